WITH active AS (
    SELECT DISTINCT username, date_trunc('month', created_at) AS month
    FROM kept WHERE username IS NOT NULL AND in_period
), starts AS (
    SELECT * FROM active EXCEPT SELECT username, month + INTERVAL 1 MONTH FROM active
), streaks AS (
    SELECT a.username, s.month AS began, count(*)::INT AS months, max(a.month) AS ended
    FROM active a ASOF JOIN starts s ON a.username = s.username AND a.month >= s.month
    GROUP BY 1, 2
)
SELECT username, count(*)::INT AS streak_count, max(months) AS longest_streak,
       strftime(first(began ORDER BY months DESC, began), '%Y-%m') AS longest_start,
       coalesce(max(months) FILTER (ended = DATE '2026-03-01'), 0) AS current_streak
FROM streaks
GROUP BY username
