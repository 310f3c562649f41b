WITH totals AS (SELECT username, sum(event_score) AS total FROM kept WHERE by_person GROUP BY 1),
entries AS (
    SELECT username, topic_id, sum(event_score) AS score,
           sqrt(sum(sum(event_score) ** 2) OVER (PARTITION BY username)) AS norm
    FROM tagged WHERE by_person GROUP BY 1, 2
), compared AS (
    SELECT m.username AS model_username, p.username,
           sum(m.score * p.score) / (m.norm * p.norm) AS similarity
    FROM entries m JOIN entries p ON m.topic_id = p.topic_id AND m.username <> p.username
    WHERE m.username IN (SELECT username FROM totals ORDER BY total DESC, username LIMIT 20)
    GROUP BY m.username, p.username, m.norm, p.norm
)
SELECT model_username,
       row_number() OVER (PARTITION BY model_username
                          ORDER BY round(similarity, 6) DESC, total DESC, username)::INT AS rank,
       username, similarity
FROM compared JOIN totals USING (username)
QUALIFY rank <= 10
