SELECT username, event_type, repo_name, created_at FROM flat
