-- uses: movie_genres, title_countries
SELECT country, count(*) AS no_of_comedy_movies
FROM title_countries
WHERE show_id IN (SELECT show_id FROM movie_genres WHERE genre = 'Comedies')
GROUP BY ALL
