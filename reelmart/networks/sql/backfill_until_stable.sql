-- uses: stg_titles, title_directors, known_countries
WITH RECURSIVE filled (show_id, country, fill_round) USING KEY (show_id, country) AS (
    SELECT DISTINCT show_id, country, 0 FROM known_countries WHERE country <> ''
    UNION ALL
    SELECT DISTINCT show_id, country, (SELECT max(fill_round) + 1 FROM filled)
    FROM title_directors JOIN (
        SELECT director, min(country) AS country FROM recurring.filled JOIN title_directors USING (show_id) GROUP BY ALL
    ) USING (director)
    WHERE show_id IN (SELECT show_id FROM stg_titles WHERE country IS NULL EXCEPT SELECT show_id FROM recurring.filled)
)
SELECT *
FROM filled
WHERE fill_round > 0
