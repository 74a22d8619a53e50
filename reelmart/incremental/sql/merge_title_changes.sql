-- uses: winning_changes
SELECT * FROM raw_titles ANTI JOIN winning_changes USING (show_id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, extracted_at, is_deleted, record_id) FROM winning_changes WHERE NOT is_deleted
