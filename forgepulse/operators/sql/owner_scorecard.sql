WITH stints AS (
    SELECT username, year(created_at)::INT AS year, split_part(lower(repo_name), '/', 1) AS owner,
           sum(event_score) AS score
    FROM kept WHERE by_person AND hands_on AND created_at IS NOT NULL GROUP BY 1, 2, 3
)
SELECT owner, year, count(*) AS people_count,
       count(*) FILTER (year = list_min(active)) AS new_people,
       count(*) FILTER (list_contains(active, year - 1)) AS retained_people,
       sum(score) AS total_score
FROM (SELECT *, list(year) OVER (PARTITION BY owner, username) AS active FROM stints)
GROUP BY owner, year
