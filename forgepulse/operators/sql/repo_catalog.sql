WITH listed AS (
    SELECT repo_name, list(keyword ORDER BY keyword) AS keywords FROM name_keywords GROUP BY 1
)
SELECT repo_name, keywords, tier, multiplier, count(*) AS event_count,
       count(DISTINCT username) AS user_count, sum(event_score) AS total_score
FROM kept JOIN listed USING (repo_name)
GROUP BY 1, 2, 3, 4
