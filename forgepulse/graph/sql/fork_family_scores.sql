WITH RECURSIVE parents AS (
    SELECT fork_id, min(repo_id) AS parent_id
    FROM (SELECT repo_id, try_cast(payload ->> '$.forkee.id' AS BIGINT) AS fork_id
          FROM flat
          WHERE event_type = 'ForkEvent'
            AND json_type(payload, '$.forkee.id') IN ('BIGINT', 'UBIGINT'))
    WHERE fork_id <> repo_id
    GROUP BY fork_id
), descendants AS (
    SELECT fork_id, parent_id AS origin
    FROM parents WHERE parent_id NOT IN (SELECT fork_id FROM parents)
    UNION ALL
    SELECT p.fork_id, origin FROM parents p JOIN descendants d ON parent_id = d.fork_id
)
SELECT coalesce(origin, repo_id) AS root_id, count(DISTINCT fork_id) AS active_forks,
       coalesce(sum(event_score) FILTER (fork_id IS NULL), 0) AS own_score,
       coalesce(sum(event_score) FILTER (fork_id IS NOT NULL), 0) AS fork_score,
       sum(event_score) AS family_score
FROM kept LEFT JOIN descendants ON repo_id = fork_id
WHERE repo_id IS NOT NULL
GROUP BY 1
