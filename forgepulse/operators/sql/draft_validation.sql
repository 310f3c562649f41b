WITH proposed AS (
    SELECT rule_id, lower(trim(keyword, ' ')) AS term, multiplier FROM draft_keywords
), repos AS (
    SELECT DISTINCT repo_name, repo_name NOT IN (SELECT repo_name FROM name_tiers) AS is_new
    FROM filed
), reach AS (
    SELECT rule_id, term, multiplier, count(repo_name) AS repo_count,
           count(repo_name) FILTER (is_new) AS new_repo_count
    FROM proposed LEFT JOIN repos ON contains(lower(repo_name), nullif(term, ''))
    GROUP BY 1, 2, 3
)
SELECT rule_id, term,
       CASE WHEN coalesce(term, '') = '' THEN 'blank'
            WHEN multiplier <= 0 THEN 'bad_multiplier'
            WHEN EXISTS (FROM proposed p WHERE p.term = reach.term AND p.rule_id < reach.rule_id)
                THEN 'duplicate'
            WHEN repo_count = 0 THEN 'unused' ELSE 'ok' END AS verdict,
       repo_count, new_repo_count
FROM reach
