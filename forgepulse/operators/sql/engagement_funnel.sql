WITH steps AS (
    SELECT repo_name, username, event_type, created_at
    FROM kept WHERE by_person AND created_at IS NOT NULL
), stars AS (
    SELECT repo_name, username, min(created_at) AS starred_at
    FROM steps WHERE event_type = 'WatchEvent' GROUP BY 1, 2
), forks AS (
    SELECT repo_name, username, starred_at,
           min(created_at) FILTER (event_type = 'ForkEvent' AND created_at >= starred_at)
               AS forked_at
    FROM stars JOIN steps USING (repo_name, username) GROUP BY 1, 2, 3
), pulls AS (
    SELECT repo_name, username, starred_at, forked_at,
           min(created_at) FILTER (event_type = 'PullRequestEvent' AND created_at >= forked_at)
               AS pulled_at
    FROM forks JOIN steps USING (repo_name, username) GROUP BY 1, 2, 3, 4
)
SELECT repo_name, count(*) AS starred, count(forked_at) AS forked, count(pulled_at) AS contributed,
       avg((epoch_us(pulled_at) - epoch_us(starred_at)) / 86400e6) AS mean_days
FROM pulls
GROUP BY repo_name
