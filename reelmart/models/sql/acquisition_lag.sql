-- uses: title_lags
SELECT
    release_year::DOUBLE AS release_decade,
    count(*) AS titles,
    round(10 * sum(lag) / count(*)) / 10 AS avg_lag_years,
    quantile_cont(lag, 0.5) AS median_lag_years
FROM title_lags
GROUP BY ALL
