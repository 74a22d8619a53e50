-- uses: history_months, dim_title
SELECT
    month_start,
    count(*) FILTER (date_added >= month_start) AS titles_added,
    count(*) AS catalogue_size,
    avg((type = 'TV Show')::INTEGER) FILTER (date_added >= month_start - INTERVAL 11 MONTHS) AS tv_share_12m
FROM history_months JOIN dim_title ON date_added <= last_day(month_start)
GROUP BY ALL
