-- uses: csv_headers, contract_columns, export_breaches
SELECT
    export_date,
    file_name,
    header_ok,
    count(breaches) AS n_records,
    count(*) FILTER (breaches NOT IN ([], ['unique:show_id'])) AS n_bad,
    header_ok AND n_bad = 0 AS loaded
FROM (
    SELECT export_date, file_name, count(rule) = 0 AS header_ok
    FROM csv_headers LEFT JOIN contract_columns USING (export_date, file_name)
    GROUP BY ALL
)
LEFT JOIN export_breaches USING (export_date, file_name)
GROUP BY export_date, file_name, header_ok
