WITH dropped AS (
    SELECT repo_name, count(*) AS event_count, count(DISTINCT username) AS user_count,
           regexp_replace(lower(repo_name), '[-_./]', '', 'g') AS squashed
    FROM filed ANTI JOIN name_keywords USING (repo_name)
    GROUP BY repo_name
)
SELECT repo_name, keyword, event_count, user_count
FROM dropped JOIN topic_keywords ON contains(squashed, regexp_replace(keyword, '[-_./]', '', 'g'))
WHERE regexp_matches(keyword, '[-_./]')
