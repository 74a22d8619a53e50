-- uses: stg_titles, title_genres, title_directors, title_countries
SELECT
    show_id, type, title, date_added, release_year,
    (SELECT string_agg(genre, ', ' ORDER BY genre) FROM title_genres WHERE show_id = t.show_id) AS genres,
    (SELECT string_agg(director, ', ' ORDER BY director) FROM title_directors WHERE show_id = t.show_id) AS directors,
    (SELECT string_agg(country, ', ' ORDER BY country) FROM title_countries WHERE show_id = t.show_id) AS countries,
    country IS NULL AND show_id IN (SELECT show_id FROM title_countries) AS country_borrowed
FROM stg_titles t
