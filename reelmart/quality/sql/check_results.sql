-- uses: declared_checks, checked_values, staged_records
WITH offences AS (
    SELECT table_name, column_name, 'not_null' AS rule FROM checked_values WHERE value IS NULL
    UNION ALL
    SELECT table_name, column_name, 'unique' FROM checked_values
    GROUP BY table_name, column_name, value HAVING count(value) > 1
    UNION ALL
    SELECT table_name, column_name, 'relationships'
    FROM checked_values ANTI JOIN (FROM checked_values WHERE table_name ^@ 'dim_') USING (column_name, value)
    WHERE value IS NOT NULL
    UNION ALL
    SELECT unnest(['stg_titles', 'dim_title']), 'type', 'accepted_values'
    FROM (SELECT DISTINCT type FROM staged_records WHERE type NOT IN ('Movie', 'TV Show'))
    UNION ALL
    SELECT 'dim_title', 'duration_minutes', 'accepted_range' FROM staged_records WHERE duration_minutes < 1
    UNION ALL
    SELECT 'stg_titles', 'date_added', 'not_in_future' FROM staged_records WHERE date_added > as_of
)
SELECT table_name, column_name, rule, count(offences.rule) AS n_failures, n_failures = 0 AS passed
FROM declared_checks LEFT JOIN offences USING (table_name, column_name, rule)
GROUP BY table_name, column_name, rule
