-- uses: title_directors, codirectors
WITH RECURSIVE reached (director, distance) USING KEY (director) AS (
    (SELECT director, 0 FROM title_directors GROUP BY director ORDER BY count(*) DESC, director LIMIT 1)
    UNION ALL
    SELECT DISTINCT partner, distance + 1
    FROM reached JOIN codirectors USING (director)
    WHERE partner NOT IN (SELECT director FROM recurring.reached)
)
SELECT DISTINCT director, distance
FROM title_directors LEFT JOIN reached USING (director)
