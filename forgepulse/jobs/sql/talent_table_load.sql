SELECT username, sum(event_score) AS total_score, count(*) AS event_count,
       arg_max(tier, multiplier) AS tier, max(created_at) AS last_seen
FROM kept
WHERE username IS NOT NULL
GROUP BY username
