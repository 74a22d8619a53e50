-- uses: staged_records
SELECT
    show_id, type, title, director, country, cast_members, date_added, release_year,
    rating, listed_in, description, duration_minutes, num_seasons
FROM staged_records
