-- uses: export_records, export_refusals
SELECT export_date, (SELECT count(*) FROM export_records WHERE export_date = days.export_date) AS n_rows
FROM (SELECT export_date FROM export_lines EXCEPT SELECT export_date FROM export_refusals) days
