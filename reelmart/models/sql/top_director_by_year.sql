-- uses: dim_title, title_directors
SELECT DISTINCT ON (year_added) year(date_added) AS year_added, director, count(*) AS no_of_movies
FROM title_directors JOIN dim_title USING (show_id)
WHERE type = 'Movie' AND year_added IS NOT NULL
GROUP BY year_added, director
ORDER BY year_added, no_of_movies DESC, director
