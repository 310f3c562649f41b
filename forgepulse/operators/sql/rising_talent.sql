WITH people AS (
    SELECT username,
           coalesce(sum(event_score) FILTER (month BETWEEN '2026-01' AND '2026-03'), 0)
               AS recent_score,
           coalesce(sum(event_score) FILTER (month BETWEEN '2025-10' AND '2025-12'), 0)
               AS earlier_score,
           recent_score - earlier_score AS gain, min(month) >= '2026-01' AS is_new
    FROM (SELECT *, strftime(created_at, '%Y-%m') AS month FROM kept WHERE by_person)
    GROUP BY username
)
SELECT row_number() OVER (ORDER BY gain DESC, username)::INT AS rank, *
FROM people
WHERE gain > 0
QUALIFY rank <= 100
