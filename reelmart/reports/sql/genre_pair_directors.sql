-- uses: movie_genres, title_directors
WITH holders AS (
    SELECT 'movie' AS kind, show_id AS holder, genre FROM movie_genres
    UNION
    SELECT 'director', director, genre FROM movie_genres JOIN title_directors USING (show_id)
)
SELECT
    a.genre AS genre_a,
    b.genre AS genre_b,
    count(*) FILTER (kind = 'director') AS n_directors,
    count(*) FILTER (kind = 'movie') AS n_movies
FROM holders a JOIN holders b USING (kind, holder)
WHERE a.genre < b.genre
GROUP BY ALL
