WITH members AS (
    SELECT 'topic_month' AS grain, topic, strftime(created_at, '%Y-%m') AS month,
           event_score, username, repo_name
    FROM tagged
    UNION ALL SELECT 'topic', topic, 'all', event_score, username, repo_name FROM tagged
    UNION ALL SELECT 'month', 'all', strftime(created_at, '%Y-%m'), event_score, username, repo_name
              FROM kept
    UNION ALL SELECT 'all', 'all', 'all', event_score, username, repo_name FROM kept
)
SELECT grain, topic, coalesce(month, 'unknown') AS month, sum(event_score) AS total_score,
       count(*) AS event_count, count(DISTINCT username) AS user_count,
       count(DISTINCT repo_name) AS repo_count
FROM members
GROUP BY 1, 2, 3
