WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM incoming_titles UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_id))))
    GROUP BY ALL
    UNION ALL
    SELECT column_name, NULL, 0 FROM (DESCRIBE incoming_titles) WHERE column_name <> 'record_id'
)
SELECT
    column_name,
    sum(n)::BIGINT AS n_rows,
    (sum(n) FILTER (value IS NULL))::BIGINT AS n_null,
    count(value) AS n_distinct,
    max(length(value))::INTEGER AS max_length,
    any_value(value ORDER BY n DESC, value) AS top_value,
    max(if(value IS NULL, 0, n)) AS top_count
FROM counts
GROUP BY ALL
