-- The newest accepted export as a source for the models.
-- uses: export_records, accepted_exports
SELECT * EXCLUDE (export_date, file_name, too_long), 0::BIGINT AS record_id, export_date AS as_of
FROM export_records
WHERE export_date = (SELECT max(export_date) FROM accepted_exports)
