WITH pulls AS (
    SELECT *, payload ->> '$.pull_request.user.login' AS author,
           payload ->> '$.pull_request.id' AS pull_id
    FROM kept
), openings AS (
    SELECT author, pull_id, min(created_at) AS opened_at
    FROM pulls WHERE event_type = 'PullRequestEvent' AND (payload ->> '$.action') = 'opened'
    GROUP BY 1, 2
), reviews AS (
    SELECT username, bool_or((payload ->> '$.review.state') = 'approved') AS approved,
           min(epoch_us(created_at) - epoch_us(opened_at)) / 3600e6 AS hours
    FROM pulls LEFT JOIN openings USING (author, pull_id)
    WHERE event_type = 'PullRequestReviewEvent' AND by_person
      AND author <> username AND pull_id IS NOT NULL
    GROUP BY username, author, pull_id
)
SELECT username, count(*) AS reviewed_pulls, count(*) FILTER (approved) AS approved_pulls,
       median(hours) FILTER (hours >= 0) AS median_response_hours
FROM reviews
GROUP BY username
