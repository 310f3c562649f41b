SELECT event_id, repo_name, tier, multiplier FROM kept
