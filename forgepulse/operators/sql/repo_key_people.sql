WITH people AS (
    SELECT repo_name, username, sum(event_score) AS score
    FROM kept WHERE by_person AND hands_on GROUP BY 1, 2
), placed AS (
    SELECT *, row_number() OVER best_first AS place, sum(score) OVER best_first AS running,
           sum(score) OVER (PARTITION BY repo_name) AS total
    FROM people
    WINDOW best_first AS (PARTITION BY repo_name ORDER BY score DESC, username)
)
SELECT repo_name, count(*) AS people_count, sum(score) AS total_score,
       arg_min(username, place) AS top_username, max(score) / sum(score) AS top_share,
       min(place) FILTER (2 * running >= total) AS half_count
FROM placed
GROUP BY repo_name
