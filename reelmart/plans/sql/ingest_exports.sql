-- uses: accepted_exports
SELECT
    run_date,
    CASE
        WHEN run_date IN (SELECT export_date FROM accepted_exports) THEN 0
        WHEN run_date IN (SELECT export_date FROM export_lines) THEN 2
        ELSE 1
    END AS exit_code,
    (SELECT arg_max(n_rows, export_date) FROM accepted_exports WHERE export_date <= run_date) AS n_rows
FROM (
    SELECT unnest(generate_series(min(export_date), max(export_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM export_lines
)
