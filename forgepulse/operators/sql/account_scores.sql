WITH once AS (
    SELECT account_id, max(event_score) AS score FROM kept GROUP BY account_id, event_id
), totals AS (
    SELECT account_id, count(*) AS event_count, sum(score) AS total_score
    FROM once GROUP BY account_id
), logins AS (
    SELECT account_id, count(DISTINCT username) AS login_count, sum(event_score) AS raw_score,
           first(username ORDER BY event_id DESC, username) FILTER (username IS NOT NULL) AS newest
    FROM kept GROUP BY account_id
)
SELECT account_id, newest AS username, login_count, event_count, total_score, raw_score
FROM totals JOIN logins USING (account_id)
