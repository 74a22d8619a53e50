-- uses: dim_title
SELECT show_id, release_year, year(date_added) - release_year AS lag
FROM dim_title
WHERE lag >= 0
