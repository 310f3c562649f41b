SELECT event_id, shard, username, event_type, repo_name, created_at FROM filed
