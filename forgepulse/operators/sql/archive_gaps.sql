WITH empty_hours AS (
    SELECT unnest(range(TIMESTAMP '2021-01-01', TIMESTAMP '2026-04-01', INTERVAL 1 HOUR)) AS began
    EXCEPT SELECT date_trunc('hour', created_at) FROM flat
), runs AS (
    SELECT began, began - to_hours(row_number() OVER (ORDER BY began)) AS run FROM empty_hours
), gaps AS (
    SELECT min(began) AS gap_start, max(began) + INTERVAL 1 HOUR AS gap_end, count(*) AS hours
    FROM runs GROUP BY run HAVING count(*) >= 6
)
SELECT gap_start, gap_end, hours,
       count(DISTINCT event_id) FILTER (NOT withdrawn) AS delivered_events
FROM gaps LEFT JOIN event_deliveries ON created_at >= gap_start AND created_at < gap_end
GROUP BY 1, 2, 3
