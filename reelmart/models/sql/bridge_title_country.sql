-- uses: title_countries
SELECT md5(coalesce(show_id, '_dbt_utils_surrogate_key_null_')) AS title_key, md5(country) AS country_key
FROM title_countries
