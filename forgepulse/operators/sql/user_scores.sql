SELECT username, sum(event_score) AS total_score, count(*) AS event_count,
       count(DISTINCT repo_name) AS repo_count,
       count(DISTINCT strftime(created_at, '%Y-%m')) AS active_months,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM kept
WHERE username IS NOT NULL
GROUP BY username
