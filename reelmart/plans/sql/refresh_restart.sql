-- uses: table_sizes
SELECT table_name, if(layer = 'raw', 'load', 'build') AS step, if(layer = 'raw', 1, 2) AS attempts, n_rows
FROM table_sizes
WHERE layer IN ('raw', 'marts', 'analysis')
