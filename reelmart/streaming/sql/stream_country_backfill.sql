-- uses: valid_changes, director_country
WITH pieces AS (
    SELECT
        change_id,
        show_id,
        country IS NULL AS borrowed,
        regexp_replace(unnest(string_split(coalesce(country, director), ',')), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS piece
    FROM valid_changes
    WHERE NOT is_deleted
)
SELECT DISTINCT change_id, if(borrowed, lender.country, piece) AS country, show_id, borrowed
FROM pieces LEFT JOIN director_country lender ON lender.director = piece
WHERE if(borrowed, lender.country, piece) <> ''
