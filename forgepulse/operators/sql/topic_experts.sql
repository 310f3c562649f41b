WITH people AS (
    SELECT topic, username, sum(event_score) AS total_score,
           count(DISTINCT repo_name) AS repo_count,
           count(*) FILTER (event_type = 'PullRequestReviewEvent') AS review_count
    FROM tagged WHERE by_person AND hands_on GROUP BY 1, 2
)
SELECT topic,
       row_number() OVER (PARTITION BY topic ORDER BY total_score DESC, username)::INT AS rank,
       username, total_score, repo_count, review_count
FROM people
QUALIFY rank <= 25
