-- uses: title_directors
SELECT DISTINCT md5(director) AS director_key, director
FROM title_directors
