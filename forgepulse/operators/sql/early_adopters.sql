WITH adoptions AS (
    SELECT username, keyword, epoch_us(min(created_at)) AS adopted_at
    FROM kept JOIN name_keywords USING (repo_name)
    WHERE by_person AND hands_on AND in_period
    GROUP BY username, keyword
), placed AS (
    SELECT username, keyword,
           10 * count(*) OVER (PARTITION BY keyword ORDER BY adopted_at)
               <= count(*) OVER (PARTITION BY keyword) AS is_early,
           (median(adopted_at) OVER (PARTITION BY keyword) - adopted_at) / 86400e6 AS lead_days
    FROM adoptions
)
SELECT username, count(*) AS adopted_count,
       coalesce(list(keyword ORDER BY keyword) FILTER (is_early), []) AS early_keywords,
       avg(lead_days) FILTER (is_early) AS mean_lead_days
FROM placed
GROUP BY username
