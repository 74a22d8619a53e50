-- uses: csv_records
SELECT export_date, file_name, coalesce(fields, []) AS header
FROM (SELECT DISTINCT export_date, file_name FROM export_lines)
LEFT JOIN (FROM csv_records WHERE record_no = 1) USING (export_date, file_name)
