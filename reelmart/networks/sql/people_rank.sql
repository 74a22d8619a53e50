-- uses: title_directors, title_actors
WITH RECURSIVE neighbours AS (
    SELECT DISTINCT unnest([director, actor]) AS person, unnest([actor, director]) AS neighbour
    FROM title_directors JOIN title_actors USING (show_id)
    WHERE director <> actor
), scores (person, n_neighbours, score, iteration) AS (
    SELECT person, count(*), 1::DOUBLE, 0 FROM neighbours GROUP BY person
    UNION ALL
    SELECT neighbour, count(*), 0.15 + 0.85 * sum(score / n_neighbours), iteration + 1
    FROM scores JOIN neighbours USING (person)
    WHERE iteration < 20
    GROUP BY neighbour, iteration
)
SELECT person, n_neighbours, score
FROM scores
WHERE iteration = 20
