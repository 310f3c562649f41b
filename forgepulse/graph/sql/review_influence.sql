WITH RECURSIVE edges AS (
    SELECT DISTINCT author, username
    FROM (SELECT payload ->> '$.pull_request.user.login' AS author, username
          FROM kept WHERE event_type = 'PullRequestReviewEvent' AND by_person)
    WHERE author <> username AND NOT ends_with(author, '[bot]')
), nodes AS (
    SELECT person, count(*) OVER () AS people,
           (SELECT count(*) FROM edges WHERE author = person) AS outgoing,
           (SELECT count(*) FROM edges WHERE username = person) AS incoming
    FROM (SELECT author AS person FROM edges UNION SELECT username FROM edges)
), ranks AS (
    SELECT 0 AS step, *, 1 / people AS influence FROM nodes
    UNION ALL
    SELECT r.step + 1, r.person, r.people, r.outgoing, r.incoming,
           0.15::DOUBLE / r.people + 0.85::DOUBLE * (
               coalesce(sum(s.influence / s.outgoing), 0)
               + sum(CASE WHEN r.outgoing = 0 THEN r.influence ELSE 0 END) OVER () / r.people)
    FROM ranks r
    LEFT JOIN edges e ON e.username = r.person
    LEFT JOIN ranks s ON s.person = e.author
    WHERE r.step < 20
    GROUP BY r.step, r.person, r.people, r.outgoing, r.incoming, r.influence
)
SELECT person AS username, incoming AS authors_reviewed, influence FROM ranks WHERE step = 20
