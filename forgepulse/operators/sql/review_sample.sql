WITH candidates AS (
    SELECT repo_name, tier, count(*) AS event_count
    FROM kept ANTI JOIN repo_labels USING (repo_name) GROUP BY 1, 2
)
SELECT *, count(*) OVER tiers / least(count(*) OVER tiers, 20) AS stands_for
FROM candidates
WINDOW tiers AS (PARTITION BY tier)
QUALIFY row_number() OVER (PARTITION BY tier ORDER BY sha256(repo_name)) <= 20
