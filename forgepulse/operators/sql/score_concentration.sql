WITH totals AS (
    SELECT topic, sum(event_score) AS total FROM tagged WHERE by_person GROUP BY topic, username
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY total DESC) AS place,
           count(*) OVER (PARTITION BY topic) AS people
    FROM totals
), spread AS (
    SELECT topic, sum(abs(a.total - b.total)) AS differences
    FROM totals a JOIN totals b USING (topic) GROUP BY topic
)
SELECT topic, count(*) AS people_count, median(total) AS median_score,
       sum(total) FILTER (place <= (people + 99) // 100) / sum(total) AS top_share,
       max(differences) / (2 * count(*) * sum(total)) AS gini
FROM placed JOIN spread USING (topic)
GROUP BY topic
