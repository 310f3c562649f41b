WITH links AS (
    SELECT DISTINCT username, repo_name, repo_name IN (SELECT repo_name FROM name_tiers) AS is_ai
    FROM filed WHERE by_person AND repo_name IS NOT NULL
), people AS (
    SELECT username, bool_or(is_ai) AS engaged FROM links GROUP BY username
), tokens AS (
    SELECT username, repo_name,
           unnest(regexp_extract_all(lower(substr(repo_name, strpos(repo_name, '/') + 1)),
                                     '[a-z0-9]+')) AS token
    FROM links WHERE NOT is_ai AND contains(repo_name, '/')
)
SELECT token, count(DISTINCT repo_name) AS repo_count, count(DISTINCT username) AS people_count,
       count(DISTINCT username) FILTER (engaged) AS ai_people_count,
       ai_people_count / people_count / nullif((SELECT avg(engaged::INT) FROM people), 0) AS lift
FROM tokens JOIN people USING (username)
WHERE length(token) >= 3
GROUP BY token
HAVING people_count >= 5
