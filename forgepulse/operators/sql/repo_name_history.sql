WITH sightings AS (
    SELECT repo_id, repo_name, created_at, row_number() OVER in_order AS place,
           lag(repo_name) OVER in_order AS name_before
    FROM flat
    WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL AND created_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY repo_id ORDER BY created_at, event_id, repo_name)
)
SELECT repo_id, (row_number() OVER runs)::INT AS version, repo_name, created_at AS valid_from,
       lead(created_at) OVER runs AS valid_to, multiplier
FROM sightings LEFT JOIN name_tiers USING (repo_name)
WHERE repo_name IS DISTINCT FROM name_before
WINDOW runs AS (PARTITION BY repo_id ORDER BY place)
