WITH RECURSIVE links AS (
    SELECT DISTINCT username, repo_name FROM kept WHERE by_person AND hands_on
), neighbours AS (
    SELECT DISTINCT a.username, b.username AS other FROM links a JOIN links b USING (repo_name)
), reachable AS (
    SELECT username, username AS origin
    FROM neighbours GROUP BY username HAVING username = min(other)
    UNION
    SELECT other, origin FROM reachable JOIN neighbours USING (username) WHERE other > origin
), members AS (
    SELECT username, min(origin) AS network FROM reachable GROUP BY username
), sizes AS (
    SELECT network, count(DISTINCT username) AS people_count,
           count(DISTINCT repo_name) AS repo_count
    FROM members JOIN links USING (username) GROUP BY network
)
SELECT username, network, people_count, repo_count FROM members JOIN sizes USING (network)
