WITH named AS (
    SELECT login, year(fetched_at)::INT AS year, to_employer,
           lag(to_employer) OVER (PARTITION BY login ORDER BY fetched_at, fetch_id) AS from_employer
    FROM (SELECT *, regexp_replace(trim(lower(company), ' '), '^@', '') AS to_employer
          FROM user_profiles)
    WHERE to_employer <> ''
)
SELECT year, from_employer, to_employer, count(DISTINCT login) AS people_count,
       sum(event_score) AS total_score
FROM (SELECT DISTINCT * FROM named WHERE from_employer <> to_employer)
JOIN kept ON login = username AND by_person
GROUP BY 1, 2, 3
