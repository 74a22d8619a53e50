-- uses: staged_records on appended_changes
SELECT title_key, show_id, type, title, date_added, release_year, duration_minutes, num_seasons, change_id
FROM staged_records_on_appended_changes
