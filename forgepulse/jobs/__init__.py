"""Batch jobs that maintain stored tables. Each is idempotent and safe to rerun after a failure."""
