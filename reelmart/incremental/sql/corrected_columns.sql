-- uses: title_versions
WITH cells AS (
    FROM (SELECT * EXCLUDE (version_no) REPLACE (release_year::TEXT AS release_year) FROM title_versions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (show_id, valid_from, valid_to))))
)
SELECT
    column_name,
    count(*) FILTER (earlier.value IS NULL) AS n_filled,
    count(*) FILTER (later.value IS NULL) AS n_cleared,
    count(*) FILTER (earlier.value <> later.value) AS n_rewritten
FROM cells earlier JOIN cells later USING (show_id, column_name)
WHERE earlier.valid_to = later.valid_from AND earlier.value IS DISTINCT FROM later.value
GROUP BY ALL
