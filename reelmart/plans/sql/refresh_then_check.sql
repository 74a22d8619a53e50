-- uses: accepted_exports, check_results on newest_export, table_sizes on newest_export
SELECT
    table_name, column_name, rule,
    (SELECT max(export_date) FROM accepted_exports) AS export_date,
    n_rows, n_failures, passed
FROM check_results_on_newest_export JOIN table_sizes_on_newest_export USING (table_name)
WHERE EXISTS (FROM accepted_exports)
