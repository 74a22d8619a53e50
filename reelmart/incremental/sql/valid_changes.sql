SELECT DISTINCT *
FROM title_changes
WHERE show_id IS NOT NULL AND (
    is_deleted OR (
        type IN ('Movie', 'TV Show')
        AND title IS NOT NULL
        AND listed_in IS NOT NULL
        AND release_year BETWEEN 1900 AND 2100
    )
)
