WITH skills AS (SELECT DISTINCT username, topic_id, topic FROM tagged WHERE by_person),
sized AS (SELECT *, count(*) OVER (PARTITION BY topic_id) AS pool FROM skills)
SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS shared_people,
       count(*) / (a.pool + b.pool - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT username) FROM skills) / (a.pool * b.pool) AS lift
FROM sized a JOIN sized b ON a.username = b.username AND a.topic_id < b.topic_id
GROUP BY a.topic, b.topic, a.pool, b.pool
