WITH visits AS (
    SELECT DISTINCT keyword, username, date_trunc('quarter', created_at) AS began
    FROM kept JOIN name_keywords USING (repo_name) WHERE by_person AND in_period
), marked AS (
    SELECT *, began = min(began) OVER (PARTITION BY keyword, username) AS is_first FROM visits
), calendar AS (
    SELECT keyword,
           unnest(generate_series(min(began), TIMESTAMP '2026-01-01', INTERVAL 3 MONTH)) AS began
    FROM visits GROUP BY keyword
), counted AS (
    SELECT keyword, began, count(username) AS active_people,
           count(username) FILTER (is_first) AS new_people
    FROM calendar LEFT JOIN marked USING (keyword, began) GROUP BY 1, 2
)
SELECT keyword, year(began) || '-Q' || quarter(began) AS quarter, active_people, new_people,
       (sum(new_people) OVER history)::BIGINT AS total_people,
       active_people / nullif(lag(active_people) OVER history, 0) AS growth
FROM counted
WINDOW history AS (PARTITION BY keyword ORDER BY began)
