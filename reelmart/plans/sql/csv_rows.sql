-- The records below the headers, bound to columns and numbered from 1 within each file.
-- uses: csv_records, csv_headers
SELECT
    export_date,
    file_name,
    record_no - 1 AS record_no,
    header,
    cells[list_position(header, 'show_id')] AS show_id,
    cells[list_position(header, 'type')] AS type,
    cells[list_position(header, 'title')] AS title,
    cells[list_position(header, 'director')] AS director,
    cells[list_position(header, 'cast')] AS cast_members,
    cells[list_position(header, 'country')] AS country,
    cells[list_position(header, 'date_added')] AS date_added,
    cells[list_position(header, 'release_year')] AS release_year,
    cells[list_position(header, 'rating')] AS rating,
    cells[list_position(header, 'duration')] AS duration,
    cells[list_position(header, 'listed_in')] AS listed_in,
    cells[list_position(header, 'description')] AS description,
    len(cells) > len(header) AS too_long
FROM (
    SELECT
        *,
        [
            -- The field texts that mean "no value".
            if(field IN (
                '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
            ), NULL, field)
            FOR field IN fields
        ] AS cells
    FROM csv_records JOIN csv_headers USING (export_date, file_name)
    WHERE record_no > 1
)
