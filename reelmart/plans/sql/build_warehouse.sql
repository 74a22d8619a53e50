-- uses: table_sizes, check_results
WITH failed AS (
    SELECT coalesce(list(DISTINCT table_name), []) AS names FROM check_results WHERE NOT passed
)
SELECT
    table_name,
    layer,
    CASE
        WHEN layer <> 'staging' AND list_contains(names, 'stg_titles') THEN 'skipped'
        WHEN list_has_any(dimensions, [split_part(name, '_', -1) FOR name IN names]) THEN 'skipped'
        WHEN list_contains(names, table_name) THEN 'failed'
        ELSE 'ok'
    END AS status,
    if(status = 'skipped', NULL, n_rows) AS n_rows
FROM table_sizes, failed
WHERE layer <> 'raw'
