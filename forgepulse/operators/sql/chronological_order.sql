SELECT row_number() OVER (ORDER BY created_at NULLS FIRST, username NULLS FIRST,
                                   repo_name NULLS FIRST, event_type NULLS FIRST) AS position,
       username, event_type, repo_name, created_at, event_score
FROM kept
