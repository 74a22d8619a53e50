-- One edit leaves a common start and end that together cover all but one character of the longer title.
-- DuckDB's levenshtein counts bytes, so it serves only to narrow the pairs down.
-- uses: stg_titles
WITH close AS (
    SELECT
        a.show_id AS show_id_a, b.show_id AS show_id_b, a.title AS title_a, b.title AS title_b,
        upper(a.title) AS x, upper(b.title) AS y, greatest(length(x), length(y)) AS n
    FROM stg_titles a JOIN stg_titles b USING (type, release_year)
    WHERE a.show_id < b.show_id AND CASE WHEN abs(length(x) - length(y)) <= 1 THEN levenshtein(x, y) <= 4 END
)
SELECT show_id_a, show_id_b, title_a, title_b
FROM close
WHERE list_bool_or([left(x, i) = left(y, i) AND right(x, n - 1 - i) = right(y, n - 1 - i) FOR i IN range(n)])
