-- uses: staged_records on delivery
SELECT record_id, show_id, date_added
FROM staged_records_on_delivery
WHERE date_added > as_of
