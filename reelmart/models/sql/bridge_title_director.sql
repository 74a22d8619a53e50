-- uses: title_directors
SELECT md5(coalesce(show_id, '_dbt_utils_surrogate_key_null_')) AS title_key, md5(director) AS director_key
FROM title_directors
