WITH proposed AS (
    SELECT lower(trim(keyword, ' ')) AS term, coalesce(multiplier, 1) AS factor FROM draft_keywords
), repos AS (
    SELECT repo_name, max(factor) AS factor
    FROM (SELECT DISTINCT repo_name FROM filed) JOIN proposed ON contains(lower(repo_name), term)
    WHERE term <> '' AND factor > 0
    GROUP BY repo_name
), points AS (
    SELECT username, event_score AS old_points, 0 AS new_points FROM kept
    UNION ALL
    SELECT username, 0, coalesce(weight, 1) * factor
    FROM filed JOIN repos USING (repo_name) LEFT JOIN event_weights USING (event_type)
)
SELECT username, sum(old_points) AS old_score, sum(new_points) AS new_score,
       rank() OVER (ORDER BY sum(old_points) DESC) AS old_rank,
       rank() OVER (ORDER BY sum(new_points) DESC) AS new_rank
FROM points
WHERE username IS NOT NULL
GROUP BY username
