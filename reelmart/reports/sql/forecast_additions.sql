-- uses: history_months, dim_title, title_genres
WITH additions AS (
    SELECT genre, date_trunc('month', date_added)::DATE AS month_start, count(*) AS n_titles
    FROM title_genres JOIN dim_title USING (show_id)
    WHERE date_added IS NOT NULL
    GROUP BY ALL
), series AS (
    SELECT genre, month_start, coalesce(n_titles, 0) AS y, dense_rank() OVER (ORDER BY month_start) - 1 AS x
    FROM (FROM history_months, (SELECT DISTINCT genre FROM additions)) LEFT JOIN additions USING (genre, month_start)
), lines AS (
    SELECT
        genre,
        max(month_start) AS last_month,
        if(count(*) = 1, 0, regr_slope(y, x)) AS slope,
        avg(y) + slope * (max(x) - avg(x)) AS last_value
    FROM series
    GROUP BY genre
)
SELECT genre, (last_month + to_months(ahead::INTEGER))::DATE AS month_start, last_value + slope * ahead AS forecast
FROM lines, generate_series(1, 12) horizon (ahead)
