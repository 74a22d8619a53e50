WITH records AS (
    SELECT *, [director, cast_members, country, date_added, rating, duration, listed_in, description] AS details
    FROM raw_titles
)
SELECT
    show_id, type, title,
    first(show_id) OVER copies AS kept_show_id,
    CASE
        WHEN release_year <> first(release_year) OVER copies THEN 'other_year'
        WHEN details IS NOT DISTINCT FROM first(details) OVER copies THEN 'copy'
        ELSE 'conflict'
    END AS kind
FROM records
WINDOW copies AS (PARTITION BY upper(title), type ORDER BY show_id)
QUALIFY show_id <> kept_show_id
