"""ML models for users and repositories, with aggregate features and fully distributed training."""
