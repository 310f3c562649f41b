WITH RECURSIVE links AS (
    SELECT DISTINCT username, repo_name, repo_name IN (SELECT repo_name FROM name_tiers) AS known
    FROM filed WHERE by_person AND hands_on AND repo_name IS NOT NULL
), spread AS (
    SELECT 0 AS step, repo_name, known, count(*) AS people_count, known::INT::DOUBLE AS affinity
    FROM links GROUP BY repo_name, known
    UNION ALL
    SELECT step + 1, repo_name, known, count(*),
           CASE WHEN known THEN 1 ELSE 0.85::DOUBLE * avg(mean) END
    FROM (SELECT step, username, avg(affinity) AS mean
          FROM spread JOIN links USING (repo_name) WHERE step < 10 GROUP BY 1, 2)
    JOIN links USING (username)
    GROUP BY step, repo_name, known
)
SELECT repo_name, people_count, affinity FROM spread WHERE step = 10 AND NOT known
