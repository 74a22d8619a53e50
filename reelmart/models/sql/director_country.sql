-- uses: title_directors, known_countries
SELECT DISTINCT ON (director) director, country
FROM title_directors JOIN known_countries USING (show_id)
ORDER BY country
