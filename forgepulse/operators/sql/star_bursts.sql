WITH daily AS (
    SELECT repo_name, created_at::DATE AS day, count(DISTINCT username) AS stars
    FROM kept WHERE event_type = 'WatchEvent' AND created_at IS NOT NULL GROUP BY 1, 2
)
SELECT a.repo_name, a.day, a.stars, coalesce(sum(b.stars), 0)::BIGINT AS prior_stars
FROM daily a
LEFT JOIN daily b ON a.repo_name = b.repo_name AND b.day BETWEEN a.day - 28 AND a.day - 1
GROUP BY 1, 2, 3
HAVING a.stars >= 8 AND 28 * a.stars >= 5 * prior_stars
