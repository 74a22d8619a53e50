-- Every trimmed piece of every packed list, empty and repeated ones included.
-- uses: staged_records
SELECT show_id, title_key, dimension, place, regexp_replace(piece, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS piece
FROM (
    SELECT show_id, title_key, dimension, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (
        SELECT
            show_id,
            title_key,
            unnest(['genre', 'director', 'country', 'actor']) AS dimension,
            string_split(unnest([listed_in, director, country, cast_members]), ',') AS pieces
        FROM staged_records
    )
)
