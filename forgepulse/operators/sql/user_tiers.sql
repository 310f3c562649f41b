SELECT username, sum(event_score) AS total_score,
       CASE WHEN count(*) FILTER (tier = 'ELITE') >= 3 THEN 'ELITE'
            WHEN count(*) FILTER (tier = 'AGENTIC') >= 3 THEN 'AGENTIC'
            WHEN count(*) FILTER (tier = 'BUILDER') >= 3 THEN 'BUILDER'
            WHEN count(*) FILTER (tier = 'VIBE/USER') >= 3 THEN 'VIBE/USER'
            ELSE 'BASE' END AS tier,
       CASE WHEN total_score >= 1000 THEN 3 WHEN total_score >= 100 THEN 2
            WHEN total_score >= 10 THEN 1 ELSE 0 END AS score_band
FROM kept
WHERE username IS NOT NULL
GROUP BY username
