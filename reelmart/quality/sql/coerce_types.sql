-- Exact for up to 15 significant digits. DuckDB would read an underscore as a digit separator.
SELECT
    record_id,
    release_year AS release_year_text,
    if(number = floor(number), TRY_CAST(number AS BIGINT), NULL) AS release_year
FROM (SELECT *, TRY_CAST(replace(release_year, '_', '?') AS DOUBLE) AS number FROM incoming_titles)
