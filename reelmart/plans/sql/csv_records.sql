-- The unquoted fields of every record of the archived files. Record 1 of a file is its header.
WITH lines AS (
    SELECT
        *,
        len(regexp_extract_all(line_text, '"')) AS n_quotes,
        (sum(n_quotes) OVER in_file - n_quotes) % 2 = 0 AS starts_record,
        if(row_number() OVER in_file = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS text
    FROM export_lines
    WINDOW in_file AS (PARTITION BY export_date, file_name ORDER BY line_id)
), texts AS (
    SELECT
        export_date, file_name, first_line,
        string_agg(text, chr(10) ORDER BY line_id).regexp_replace('\r$', '') AS text
    FROM (
        SELECT *, max(if(starts_record, line_id, NULL)) OVER in_file AS first_line
        FROM lines
        WINDOW in_file AS (PARTITION BY export_date, file_name ORDER BY line_id)
    )
    GROUP BY ALL
)
SELECT
    export_date,
    file_name,
    row_number() OVER (PARTITION BY export_date, file_name ORDER BY first_line) AS record_no,
    [
        if(field ^@ '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields
FROM texts
WHERE NOT regexp_full_match(text, '[ \t]*')
