WITH sizes AS (SELECT shard, count(*) AS archive_rows FROM filed GROUP BY shard),
active AS (SELECT DISTINCT username, shard FROM kept WHERE username IS NOT NULL),
marked AS (
    SELECT username, shard,
           NOT EXISTS (FROM active b WHERE b.username = a.username AND b.shard < a.shard) AS is_new,
           EXISTS (FROM active b
                   WHERE b.username = a.username
                     AND strptime(b.shard, '%Y%m') + INTERVAL 1 MONTH = strptime(a.shard, '%Y%m'))
               AS is_retained
    FROM active a
)
SELECT shard, archive_rows, count(event_id) AS kept_events,
       count(event_id) / archive_rows AS kept_share, coalesce(sum(event_score), 0) AS total_score,
       coalesce(sum(event_score) FILTER (NOT by_person), 0) AS bot_score,
       count(DISTINCT username) AS active_users,
       count(DISTINCT username) FILTER (is_new) AS new_users,
       count(DISTINCT username) FILTER (is_retained) AS retained_users
FROM sizes LEFT JOIN kept USING (shard) LEFT JOIN marked USING (shard, username)
GROUP BY shard, archive_rows
