-- uses: parsed_records on winning_changes
SELECT show_id, change_id, is_deleted, type, title, release_year, date_added, duration_minutes, num_seasons
FROM parsed_records_on_winning_changes
WHERE NOT is_deleted
UNION ALL BY NAME
SELECT show_id, change_id, is_deleted
FROM parsed_records_on_winning_changes
WHERE is_deleted
