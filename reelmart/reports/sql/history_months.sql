-- Every month from the first addition to the last.
-- uses: dim_title
SELECT unnest(generate_series(date_trunc('month', earliest), latest, INTERVAL 1 MONTH))::DATE AS month_start
FROM (SELECT min(date_added) AS earliest, max(date_added) AS latest FROM dim_title)
