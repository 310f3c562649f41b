WITH audiences AS (
    SELECT repo_name, username, count(*) OVER (PARTITION BY repo_name) AS people
    FROM (SELECT DISTINCT repo_name, username FROM kept WHERE by_person)
), pairs AS (
    SELECT a.repo_name, b.repo_name AS related_name, count(*) AS shared_people,
           count(*) / (a.people + b.people - count(*)) AS jaccard
    FROM audiences a JOIN audiences b ON a.username = b.username AND a.repo_name <> b.repo_name
    GROUP BY a.repo_name, b.repo_name, a.people, b.people
    HAVING count(*) >= 2
)
SELECT repo_name,
       row_number() OVER (PARTITION BY repo_name ORDER BY jaccard DESC, related_name)::INT AS rank,
       related_name, shared_people, jaccard
FROM pairs
QUALIFY rank <= 5
