-- uses: staged_records
SELECT title_key, show_id, type, title, date_added, release_year, rating, duration_minutes, num_seasons, description
FROM staged_records
