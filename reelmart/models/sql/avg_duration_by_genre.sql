-- uses: movie_genres
SELECT genre, round(10 * sum(duration_minutes) / count(*)) / 10 AS avg_duration_minutes, count(*) AS movie_count
FROM movie_genres
WHERE duration_minutes IS NOT NULL
GROUP BY ALL
