-- uses: table_sizes, table_sizes on reloaded_titles
SELECT
    phase,
    table_name,
    if(layer IN ('staging', 'intermediate'), 'view', 'table') AS kind,
    if(phase = 'reopened' OR layer IN ('marts', 'analysis'), built.n_rows, reloaded.n_rows) AS n_rows
FROM table_sizes built
JOIN table_sizes_on_reloaded_titles reloaded USING (table_name, layer), unnest(['reopened', 'reloaded']) phases(phase)
