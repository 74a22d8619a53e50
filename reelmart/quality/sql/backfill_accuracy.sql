-- uses: title_directors, known_countries
WITH own AS (
    SELECT DISTINCT show_id, country FROM known_countries
), tested AS (
    FROM title_directors WHERE show_id IN (SELECT show_id FROM own WHERE country <> '')
), tallies AS (
    SELECT director, country, count(*) AS n_titles FROM title_directors JOIN own USING (show_id) GROUP BY ALL
), others AS (
    SELECT show_id, director, country, own.show_id IS NOT NULL AS is_own, n_titles - is_own::INTEGER AS n_others
    FROM tested JOIN tallies USING (director) LEFT JOIN own USING (show_id, country)
    WHERE n_others > 0
), lent AS (
    (SELECT DISTINCT ON (show_id, director) 'smallest' AS method, * FROM others ORDER BY country)
    UNION ALL
    (
        SELECT DISTINCT ON (show_id, director) 'most_frequent', * FROM others
        WHERE country <> '' ORDER BY n_others DESC, country
    )
), filled AS (
    SELECT method, show_id, bool_and(is_own) AS is_right FROM lent WHERE country <> '' GROUP BY ALL
)
SELECT
    method,
    (SELECT count(DISTINCT show_id) FROM tested) AS n_tested,
    count(show_id) AS n_filled,
    count(*) FILTER (is_right) AS n_right,
    n_right / nullif(n_filled, 0) AS accuracy
FROM (VALUES ('smallest'), ('most_frequent')) methods (method) LEFT JOIN filled USING (method)
GROUP BY method
