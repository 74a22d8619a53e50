-- uses: title_genres, title_directors, title_countries
WITH spellings AS (
    SELECT 'genre' AS dimension, genre AS value, count(*) AS n_titles FROM title_genres GROUP BY ALL
    UNION ALL SELECT 'director', director, count(*) FROM title_directors GROUP BY ALL
    UNION ALL SELECT 'country', country, count(*) FROM title_countries GROUP BY ALL
)
SELECT *, first(value) OVER (variants ORDER BY n_titles DESC, value) AS preferred
FROM spellings
WINDOW variants AS (PARTITION BY dimension, trim(regexp_replace(upper(value), '[\s\v\p{Zs}]+', ' ', 'g')))
QUALIFY count(*) OVER variants > 1
