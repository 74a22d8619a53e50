-- The records of all exports with their years converted.
-- uses: csv_rows
SELECT * EXCLUDE (number) REPLACE (if(number = floor(number), TRY_CAST(number AS BIGINT), NULL) AS release_year)
FROM (SELECT *, TRY_CAST(replace(release_year, '_', '?') AS DOUBLE) AS number FROM csv_rows)
