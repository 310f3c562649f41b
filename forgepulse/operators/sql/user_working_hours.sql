WITH active AS (
    SELECT DISTINCT username, date_trunc('hour', created_at) AS began
    FROM kept WHERE by_person AND created_at IS NOT NULL
)
SELECT username, count(*) AS active_hours, step::INT AS start_hour,
       count(*) FILTER ((hour(began) - step + 24) % 24 < 8) / count(*) AS span_share
FROM active, range(24) steps(step)
GROUP BY username, step
QUALIFY row_number() OVER (PARTITION BY username ORDER BY span_share DESC, step) = 1
