-- uses: dim_title
SELECT
    year(date_added) AS year_added,
    count(*) FILTER (type = 'Movie') AS movies_added,
    count(*) FILTER (type = 'TV Show') AS tv_shows_added,
    count(*) AS total_added,
    round(1000 * tv_shows_added / total_added) / 10 AS tv_share_pct
FROM dim_title
WHERE year_added IS NOT NULL
GROUP BY year_added
