WITH visits AS (
    SELECT username, repo_name, count(*) OVER (PARTITION BY username) AS repos
    FROM (SELECT DISTINCT repo_name, username FROM kept WHERE by_person)
    QUALIFY repos >= 4
)
SELECT a.username AS username_a, b.username AS username_b, count(*) AS shared_repos,
       count(*) / (a.repos + b.repos - count(*)) AS jaccard
FROM visits a JOIN visits b ON a.repo_name = b.repo_name AND a.username < b.username
GROUP BY a.username, b.username, a.repos, b.repos
HAVING jaccard >= 0.6
