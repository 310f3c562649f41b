WITH people AS (
    SELECT username, sum(event_score) AS total_score, arg_max(tier, multiplier) AS tier
    FROM kept WHERE by_person GROUP BY username
)
SELECT *, rank() OVER (ORDER BY total_score DESC) AS overall_rank,
       rank() OVER (PARTITION BY tier ORDER BY total_score DESC) AS tier_rank,
       100 * count(*) OVER (ORDER BY total_score) / count(*) OVER () AS percentile
FROM people
