-- uses: declared_checks, checked_values on delivery
SELECT table_name, column_name, value, count(value) AS n_records
FROM checked_values_on_delivery JOIN declared_checks USING (table_name, column_name)
WHERE rule = 'unique'
GROUP BY ALL
HAVING n_records > 1
