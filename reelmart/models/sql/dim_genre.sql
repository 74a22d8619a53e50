-- uses: title_genres
SELECT DISTINCT md5(genre) AS genre_key, genre
FROM title_genres
