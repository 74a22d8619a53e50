-- uses: typed_rows
SELECT * EXCLUDE (record_no, header)
FROM typed_rows
