WITH updates AS (
    SELECT payload ->> '$.pull_request.user.login' AS author,
           payload ->> '$.pull_request.id' AS pull_id,
           (payload ->> '$.action') = 'opened' AS opens,
           (payload -> '$.pull_request.merged')::VARCHAR = 'true' AS merges,
           try_cast(payload ->> '$.pull_request.additions' AS BIGINT) AS additions,
           payload ->> '$.pull_request.base.repo.language' AS written_in, created_at
    FROM kept WHERE event_type = 'PullRequestEvent'
), pulls AS (
    SELECT author, bool_or(merges) AS merged, max(additions) AS additions,
           (epoch_us(min(created_at) FILTER (merges)) - epoch_us(min(created_at) FILTER (opens)))
               / 3600e6 AS hours,
           list(written_in) AS written_in
    FROM updates WHERE author IS NOT NULL AND pull_id IS NOT NULL GROUP BY author, pull_id
)
SELECT author AS username, count(*) AS pull_count, count(*) FILTER (merged) AS merged_count,
       coalesce(sum(additions) FILTER (merged), 0)::BIGINT AS merged_additions,
       median(hours) FILTER (hours >= 0) AS median_merge_hours,
       list_sort(list_distinct(flatten(list(written_in)))) AS languages
FROM pulls
GROUP BY author
