SELECT coalesce(event_type, '(none)') AS event_type, tier, max(weight) AS weight,
       count(*) AS event_count, sum(event_score) AS total_score,
       coalesce(sum(event_score) FILTER (NOT by_person), 0) AS bot_score,
       sum(event_score) / (SELECT sum(event_score) FROM kept) AS score_share
FROM kept
GROUP BY 1, 2
