-- uses: newest_export
SELECT * EXCLUDE (record_id, as_of)
FROM newest_export
