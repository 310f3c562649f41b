WITH verdicts AS (
    SELECT keyword, count(*) AS n, count(*) FILTER (about_ai) AS hits, 1.96::DOUBLE AS z
    FROM repo_labels JOIN topic_keywords ON contains(lower(repo_name), keyword)
    WHERE NOT holdout
    GROUP BY keyword
)
SELECT keyword, n AS labelled_repos, hits / n AS precision,
       (hits + z * z / 2 + z * sqrt(hits * (n - hits) / n + z * z / 4)) / (n + z * z)
           AS precision_at_most
FROM verdicts
