SELECT username, event_type, repo_name, created_at, event_score
FROM kept
ORDER BY created_at NULLS FIRST
