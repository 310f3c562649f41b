WITH shares AS (
    SELECT username, topic_id, topic,
           sum(event_score) / sum(sum(event_score)) OVER (PARTITION BY username) AS part
    FROM tagged WHERE username IS NOT NULL GROUP BY 1, 2, 3
)
SELECT username, list(topic ORDER BY part DESC, topic_id) AS topics,
       first(topic ORDER BY part DESC, topic_id) AS main_topic, max(part) AS main_share,
       sum(part * part) AS focus
FROM shares
GROUP BY username
