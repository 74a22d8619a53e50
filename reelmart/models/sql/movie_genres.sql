-- uses: dim_title, title_genres
SELECT show_id, genre, duration_minutes
FROM title_genres JOIN dim_title USING (show_id)
WHERE type = 'Movie'
