WITH monthly AS (
    SELECT username, strftime(created_at, '%Y-%m') AS month, sum(event_score) AS total_score
    FROM kept WHERE username IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
)
SELECT month,
       row_number() OVER (PARTITION BY month ORDER BY total_score DESC, username)::INT AS rank,
       username, total_score
FROM monthly
QUALIFY rank <= 10
