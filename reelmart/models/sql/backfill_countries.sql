-- uses: stg_titles, title_directors, director_country
SELECT show_id, director, country
FROM title_directors JOIN director_country USING (director)
WHERE show_id IN (SELECT show_id FROM stg_titles WHERE country IS NULL)
