-- uses: csv_rows
SELECT * EXCLUDE (record_no, header)
FROM csv_rows
