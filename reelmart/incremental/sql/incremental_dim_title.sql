-- uses: dim_title on merged_titles, dim_title
SELECT
    title_key,
    if(title_key IN (SELECT title_key FROM dim_title), 'update', 'insert') AS action,
    * EXCLUDE (title_key)
FROM (FROM dim_title_on_merged_titles EXCEPT FROM dim_title)
UNION ALL
SELECT title_key, 'delete', * EXCLUDE (title_key)
FROM dim_title ANTI JOIN dim_title_on_merged_titles USING (title_key)
