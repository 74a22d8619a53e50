-- uses: parsed_records
SELECT show_id, date_text, date_added, duration_text, duration_minutes, num_seasons
FROM parsed_records
