WITH scores AS (
    SELECT username, year(created_at)::INT AS year, split_part(lower(repo_name), '/', 1) AS owner,
           sum(event_score) AS score
    FROM kept WHERE by_person AND hands_on AND created_at IS NOT NULL GROUP BY 1, 2, 3
), homes AS (
    SELECT * FROM scores
    QUALIFY row_number() OVER (PARTITION BY username, year ORDER BY score DESC, owner) = 1
)
SELECT b.year, a.owner AS from_owner, b.owner AS to_owner, count(*) AS people_count,
       sum(b.score) AS arriving_score
FROM homes a JOIN homes b ON a.username = b.username AND a.year + 1 = b.year AND a.owner <> b.owner
GROUP BY 1, 2, 3
