-- uses: checked_values on delivery
SELECT table_name, column_name, record_id
FROM checked_values_on_delivery
WHERE value IS NULL
