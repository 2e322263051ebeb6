-- PageRank after 20 iterations among people named in the same record.
WITH RECURSIVE seats AS (SELECT record_id, person FROM {{record_persons}}),
edges AS (
    SELECT DISTINCT a.person, b.person AS partner
    FROM seats a JOIN seats b ON a.record_id = b.record_id AND a.person <> b.person
),
people AS (
    SELECT person, count(*) AS partners, 1 / count(*) OVER () AS even FROM edges GROUP BY person
),
scores AS (
    SELECT 0 AS iteration, person, partners, even AS score FROM people
    UNION ALL
    SELECT iteration + 1, people.person, people.partners,
           0.15 * even + 0.85 * sum(score / scores.partners)
    FROM scores JOIN edges USING (person) JOIN people ON people.person = partner
    WHERE iteration < 20
    GROUP BY iteration, people.person, people.partners, even
)
SELECT person, partners, score FROM scores WHERE iteration = 20
