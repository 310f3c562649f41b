SELECT event_id, username, event_type, repo_name, created_at, weight, multiplier, event_score
FROM kept
