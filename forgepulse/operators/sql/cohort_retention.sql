WITH active AS (
    SELECT DISTINCT username, date_trunc('month', created_at) AS month
    FROM kept WHERE by_person AND in_period
), followed AS (
    SELECT username, began, step
    FROM (SELECT username, min(month) AS began FROM active GROUP BY username), range(63) steps(step)
    WHERE began + to_months(step::INT) <= DATE '2026-03-01'
)
SELECT strftime(began, '%Y-%m') AS cohort, step::INT AS months_since, count(*) AS cohort_size,
       count(a.month) AS active_people, count(a.month) / count(*) AS retention
FROM followed f
LEFT JOIN active a ON a.username = f.username AND a.month = began + to_months(step::INT)
GROUP BY 1, 2
