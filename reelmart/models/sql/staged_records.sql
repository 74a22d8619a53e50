-- The surviving rows, with their texts beside the parsed values.
-- uses: parsed_records
SELECT *, md5(coalesce(show_id, '_dbt_utils_surrogate_key_null_')) AS title_key
FROM (
    SELECT DISTINCT ON (upper(title), type) *
    FROM parsed_records
    ORDER BY show_id NULLS LAST, record_id
)
