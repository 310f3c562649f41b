WITH buried AS (
    SELECT repo_name, list(keyword ORDER BY keyword) AS keywords
    FROM name_keywords
    GROUP BY repo_name
    HAVING NOT bool_or(regexp_matches(lower(repo_name),
                                      '(^|[^a-z])' || regexp_escape(keyword) || '([^a-z]|$)'))
)
SELECT repo_name, keywords, count(*) AS event_count, sum(event_score) AS total_score
FROM kept JOIN buried USING (repo_name)
GROUP BY 1, 2
