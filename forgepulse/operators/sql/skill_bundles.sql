WITH RECURSIVE skills AS (SELECT DISTINCT username, topic FROM tagged WHERE by_person),
everyone AS (SELECT count(DISTINCT username) AS people FROM skills),
singles AS (
    SELECT username, topic, count(*) OVER (PARTITION BY topic) / people AS chance
    FROM skills, everyone
), subsets AS (
    SELECT username, [topic] AS topics, chance FROM singles
    UNION ALL
    SELECT s.username, list_append(s.topics, n.topic), s.chance * n.chance
    FROM subsets s JOIN singles n ON n.username = s.username AND n.topic > s.topics[-1]
)
SELECT topics, count(*) AS people_count, count(*) / people AS support,
       count(*) / people / max(chance) AS lift
FROM subsets, everyone
WHERE len(topics) > 1
GROUP BY topics, people
HAVING count(*) >= 3 AND count(*) * 100 >= people
