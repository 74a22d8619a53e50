-- uses: title_genres
SELECT md5(coalesce(show_id, '_dbt_utils_surrogate_key_null_')) AS title_key, md5(genre) AS genre_key
FROM title_genres
