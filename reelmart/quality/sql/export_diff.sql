-- uses: export_records, accepted_exports
WITH cells AS (
    FROM (SELECT export_date, COLUMNS(* EXCLUDE (export_date, file_name, too_long))::TEXT FROM export_records)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (export_date, show_id))))
), steps AS (
    SELECT export_date AS newer, lag(export_date) OVER (ORDER BY export_date) AS older
    FROM accepted_exports
    QUALIFY older IS NOT NULL
), compared AS (
    SELECT
        newer, show_id, column_name,
        bool_and(export_date = newer) AS added,
        bool_and(export_date = older) AS removed,
        count(DISTINCT [value]) > 1 AS changed
    FROM steps JOIN cells ON export_date IN (older, newer)
    GROUP BY ALL
)
SELECT
    newer AS export_date,
    show_id,
    CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'changed' END AS action,
    string_agg(column_name, ',' ORDER BY column_name) FILTER (changed) AS changed_columns
FROM compared
WHERE added OR removed OR changed
GROUP BY ALL
