WITH
-- Every archive row, flattened.
flat AS MATERIALIZED (
    SELECT event_id, actor.id AS account_id, actor.login AS username, type AS event_type,
           repo.id AS repo_id, repo.name AS repo_name, created_at, shard,
           CASE WHEN json_valid(payload) THEN payload END AS payload,
           NOT ends_with(actor.login, '[bot]') AS by_person,
           type IN ('PushEvent', 'PullRequestEvent', 'PullRequestReviewEvent') AS hands_on,
           created_at >= TIMESTAMP '2021-01-01' AND created_at < TIMESTAMP '2026-04-01' AS in_period
    FROM archive_events
),
-- The rows filed in the study period.
filed AS (SELECT * FROM flat WHERE shard BETWEEN '202101' AND '202603'),
-- Each repository name with every keyword, every topic and the one tier that it has.
name_keywords AS (
    SELECT repo_name, keyword, topic_id, topic
    FROM (SELECT DISTINCT repo_name FROM flat)
    JOIN topic_keywords ON contains(lower(repo_name), keyword)
),
name_topics AS (SELECT DISTINCT repo_name, topic_id, topic FROM name_keywords),
name_tiers AS (
    SELECT repo_name, coalesce(arg_max(t.tier, t.multiplier), 'BASE') AS tier,
           coalesce(max(t.multiplier), 1)::DOUBLE AS multiplier
    FROM (SELECT DISTINCT repo_name FROM name_keywords)
    LEFT JOIN tier_keywords t ON contains(lower(repo_name), t.keyword)
    GROUP BY repo_name
),
-- The filed rows on a repository with a keyword, scored.
kept AS (
    SELECT filed.*, tier, multiplier, coalesce(w.weight, 1) AS weight,
           coalesce(w.weight, 1) * multiplier AS event_score
    FROM filed JOIN name_tiers USING (repo_name) LEFT JOIN event_weights w USING (event_type)
),
-- The kept rows once per topic.
tagged AS (SELECT * FROM kept JOIN name_topics USING (repo_name)),
-- Every raw line with its JSON object and UTC time, where it has them.
parsed_lines AS (
    SELECT *, CASE WHEN regexp_full_match(
                       stamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'
                              || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
                   THEN make_timestamp(epoch_us(try_cast(stamp AS TIMESTAMPTZ))) END AS created_at
    FROM (SELECT *, document ->> '$.created_at' AS stamp
          FROM (SELECT file_name, line,
                       CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END
                           AS document
                FROM archive_lines))
),
-- The lines that are events, flattened, and those of them that are kept, scored.
line_events AS (
    SELECT try_cast(document ->> '$.id' AS BIGINT) AS event_id,
           document ->> '$.actor.login' AS username, document ->> '$.type' AS event_type,
           document ->> '$.repo.name' AS repo_name, created_at,
           strftime(created_at, '%Y%m') AS shard
    FROM parsed_lines
    WHERE created_at IS NOT NULL
),
kept_lines AS (
    SELECT line_events.*,
           coalesce(weight, 1) * (SELECT coalesce(max(multiplier), 1) FROM tier_keywords
                                  WHERE contains(lower(repo_name), keyword)) AS event_score
    FROM line_events LEFT JOIN event_weights USING (event_type)
    WHERE shard BETWEEN '202101' AND '202603'
      AND EXISTS (FROM topic_keywords WHERE contains(lower(repo_name), keyword))
)
