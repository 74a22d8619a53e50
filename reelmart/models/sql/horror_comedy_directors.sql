-- uses: movie_genres, title_directors
SELECT
    director,
    count(*) FILTER (genre = 'Comedies') AS no_of_comedy,
    count(*) FILTER (genre = 'Horror Movies') AS no_of_horror
FROM title_directors JOIN movie_genres USING (show_id)
GROUP BY director
HAVING least(no_of_comedy, no_of_horror) > 0
