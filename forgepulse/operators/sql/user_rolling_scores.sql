WITH calendar AS (
    SELECT DATE '2021-01-01' + to_months(step::INT) AS first_day FROM range(63) steps(step)
), aged AS (
    SELECT username, first_day, event_score, date_diff('month', created_at, first_day) AS age
    FROM kept, calendar
    WHERE username IS NOT NULL AND in_period
)
SELECT username, strftime(first_day, '%Y-%m') AS month,
       coalesce(sum(event_score) FILTER (age = 0), 0) AS month_score,
       coalesce(sum(event_score) FILTER (age < 3), 0) AS score_3m,
       sum(event_score) AS score_12m
FROM aged
WHERE age BETWEEN 0 AND 11
GROUP BY 1, 2
