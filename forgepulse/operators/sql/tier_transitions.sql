WITH yearly AS (
    SELECT username, year(created_at)::INT AS year, arg_max(tier, multiplier) AS tier
    FROM kept WHERE username IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
), moves AS (
    SELECT coalesce(b.year, a.year + 1) AS year, coalesce(a.tier, 'NONE') AS from_tier,
           coalesce(b.tier, 'NONE') AS to_tier, count(*) AS user_count
    FROM yearly a FULL JOIN yearly b ON a.username = b.username AND a.year + 1 = b.year
    GROUP BY 1, 2, 3
)
SELECT *, user_count / sum(user_count) OVER (PARTITION BY year, from_tier) AS share
FROM moves
WHERE year BETWEEN 2022 AND 2026
