-- uses: bridge_rows on merged_titles, bridge_rows
SELECT *, 'insert' AS action FROM (FROM bridge_rows_on_merged_titles EXCEPT FROM bridge_rows)
UNION ALL
SELECT *, 'delete' FROM (FROM bridge_rows EXCEPT FROM bridge_rows_on_merged_titles)
