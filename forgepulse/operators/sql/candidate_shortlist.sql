WITH latest AS (
    SELECT * FROM user_profiles
    QUALIFY row_number() OVER (PARTITION BY login ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT username, company, location_text, followers, sum(event_score) AS total_score,
       sum(event_score * pow(0.5, (DATE '2026-04-01' - created_at::DATE) / 180)) AS fresh_score,
       max(created_at) AS last_seen
FROM kept JOIN latest ON login = username
WHERE by_person AND created_at < TIMESTAMP '2026-04-01' AND is_open AND hireable
GROUP BY 1, 2, 3, 4
HAVING bool_or(hands_on AND created_at >= TIMESTAMP '2025-04-01')
