-- The table, column and rule of all 37 checks.
WITH dimensions (name) AS (VALUES ('genre'), ('director'), ('country'))
SELECT table_name, column_name, unnest(rules) AS rule
FROM (
    VALUES
        ('raw_titles', 'show_id', ['not_null']),
        ('stg_titles', 'show_id', ['not_null', 'unique']),
        ('stg_titles', 'type', ['not_null', 'accepted_values']),
        ('stg_titles', 'title', ['not_null']),
        ('stg_titles', 'date_added', ['not_in_future']),
        ('dim_title', 'title_key', ['not_null', 'unique']),
        ('dim_title', 'show_id', ['not_null', 'unique']),
        ('dim_title', 'type', ['accepted_values']),
        ('dim_title', 'duration_minutes', ['accepted_range'])
    UNION ALL
    SELECT 'dim_' || name, unnest([name || '_key', name]), ['not_null', 'unique'] FROM dimensions
    UNION ALL
    SELECT 'bridge_title_' || name, unnest(['title_key', name || '_key']), ['not_null', 'relationships'] FROM dimensions
) checks (table_name, column_name, rules)
