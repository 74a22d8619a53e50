SELECT record_id, md5(show_id) AS title_key, md5(title || '-' || type || '-' || release_year) AS edition_key
FROM (
    SELECT record_id, coalesce(COLUMNS(* EXCLUDE (record_id)), '_dbt_utils_surrogate_key_null_')
    FROM incoming_titles
)
