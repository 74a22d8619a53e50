-- uses: staged_records on delivery
SELECT record_id, show_id, duration_minutes
FROM staged_records_on_delivery
WHERE duration_minutes < 1
