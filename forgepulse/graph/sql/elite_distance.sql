WITH RECURSIVE links AS (
    SELECT DISTINCT username, repo_name
    FROM filed WHERE by_person AND hands_on AND repo_name IS NOT NULL
), neighbours AS (
    SELECT DISTINCT a.username, b.username AS other FROM links a JOIN links b USING (repo_name)
), found(username, hops, nearest_elite) USING KEY (username) AS (
    SELECT DISTINCT username, 0, username
    FROM links JOIN tier_keywords ON contains(lower(repo_name), keyword) AND tier = 'ELITE'
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_elite)
    FROM found JOIN neighbours USING (username)
    WHERE other NOT IN (SELECT username FROM recurring.found)
    GROUP BY other
)
SELECT username, hops, nearest_elite
FROM (SELECT DISTINCT username FROM links) LEFT JOIN found USING (username)
