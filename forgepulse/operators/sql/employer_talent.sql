WITH named AS (
    SELECT login, fetched_at, regexp_replace(trim(lower(company), ' '), '^@', '') AS company_name
    FROM user_profiles
    QUALIFY row_number() OVER (PARTITION BY login, fetched_at ORDER BY fetch_id DESC) = 1
), dated AS (SELECT * FROM kept WHERE by_person AND created_at IS NOT NULL)
SELECT coalesce(nullif(company_name, ''), '(unknown)') AS employer, year(created_at)::INT AS year,
       count(DISTINCT username) AS people_count, count(*) AS event_count,
       sum(event_score) AS total_score
FROM dated ASOF LEFT JOIN named ON login = username AND created_at >= fetched_at
GROUP BY 1, 2
