WITH latest AS (
    SELECT login, lower(trim(split_part(location_text, ',', 1), ' ')) AS spelling
    FROM user_profiles
    QUALIFY row_number() OVER (PARTITION BY login ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT coalesce(country, 'unknown') AS country, coalesce(city, 'unknown') AS city,
       latitude, longitude, count(DISTINCT username) AS people_count,
       count(DISTINCT username) FILTER (tier = 'ELITE') AS elite_count,
       sum(event_score) AS total_score
FROM kept LEFT JOIN latest ON login = username LEFT JOIN places USING (spelling)
WHERE by_person
GROUP BY 1, 2, 3, 4
