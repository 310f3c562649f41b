SELECT shard, count(*) AS row_count, count(DISTINCT event_id) AS event_count,
       count(*) - count(username) AS no_login, count(*) - count(event_type) AS no_type,
       count(*) - count(repo_name) AS no_repo, count(*) - count(created_at) AS no_time,
       count(*) FILTER (strftime(created_at, '%Y%m') < shard) AS late_rows,
       count(*) FILTER (strftime(created_at, '%Y%m') > shard) AS early_rows,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM flat
GROUP BY shard
