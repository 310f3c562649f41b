WITH hits AS (
    SELECT keyword, repo_name, count(*) OVER (PARTITION BY repo_name) = 1 AS alone
    FROM name_keywords
)
SELECT keyword, topic, count(event_id) AS event_count,
       count(DISTINCT kept.repo_name) AS repo_count, count(DISTINCT username) AS user_count,
       coalesce(sum(event_score), 0) AS total_score,
       count(event_id) FILTER (alone) AS sole_event_count
FROM topic_keywords
LEFT JOIN hits USING (keyword)
LEFT JOIN kept ON kept.repo_name = hits.repo_name
GROUP BY keyword, topic
