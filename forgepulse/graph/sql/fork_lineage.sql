WITH RECURSIVE parents AS (
    SELECT fork_id, min(repo_id) AS parent_id
    FROM (SELECT repo_id, try_cast(payload ->> '$.forkee.id' AS BIGINT) AS fork_id
          FROM flat
          WHERE event_type = 'ForkEvent'
            AND json_type(payload, '$.forkee.id') IN ('BIGINT', 'UBIGINT'))
    WHERE fork_id <> repo_id
    GROUP BY fork_id
), descendants AS (
    SELECT fork_id, parent_id AS root_id, 1 AS depth
    FROM parents WHERE parent_id NOT IN (SELECT fork_id FROM parents)
    UNION ALL
    SELECT p.fork_id, root_id, depth + 1 FROM parents p JOIN descendants d ON parent_id = d.fork_id
)
SELECT fork_id, parent_id, root_id, depth, coalesce(sum(event_score), 0) AS fork_score
FROM parents LEFT JOIN descendants USING (fork_id) LEFT JOIN kept ON repo_id = fork_id
GROUP BY 1, 2, 3, 4
