WITH evidence AS (
    SELECT username, sum(event_score) AS total_score, count(*) FILTER (is_work) AS work_events,
           count(*) FILTER (is_work AND tier IN ('BUILDER', 'AGENTIC', 'ELITE')) AS from_l3,
           count(*) FILTER (is_work AND tier IN ('AGENTIC', 'ELITE')) AS from_l4,
           count(*) FILTER (is_work AND tier = 'ELITE') AS from_l5,
           count(DISTINCT strftime(created_at, '%Y-%m')) FILTER (is_work AND tier = 'ELITE')
               AS elite_months,
           count(*) FILTER (tier = 'ELITE'
                            AND event_type IN ('PullRequestReviewEvent', 'ReleaseEvent'))
               AS steward_events
    FROM (SELECT *, hands_on OR event_type = 'ReleaseEvent' AS is_work FROM kept)
    WHERE username IS NOT NULL
    GROUP BY username
), placed AS (
    SELECT *, CASE WHEN from_l5 >= 3 AND steward_events > 0 AND elite_months >= 3 THEN 6
                   WHEN from_l5 >= 3 THEN 5 WHEN from_l4 >= 3 THEN 4 WHEN from_l3 >= 3 THEN 3
                   WHEN work_events > 0 THEN 2 ELSE 1 END AS step
    FROM evidence
)
SELECT username, 'L' || step AS level,
       ['VIBE/USER', 'VIBE/USER', 'BUILDER', 'AGENTIC', 'ELITE', 'ELITE'][step] AS level_band,
       work_events, elite_months, steward_events, total_score
FROM placed
