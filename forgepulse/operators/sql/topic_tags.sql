SELECT event_id, username, event_type, repo_name, created_at, event_score, topic_id, topic
FROM tagged
