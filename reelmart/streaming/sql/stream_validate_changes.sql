SELECT DISTINCT
    change_id,
    show_id,
    if(broken = '', 'accepted', 'quarantine') AS destination,
    nullif(broken, '') AS reasons
FROM (
    SELECT change_id, show_id, concat_ws(
        ',',
        if(NOT is_deleted AND release_year NOT BETWEEN 1900 AND 2100, 'in_range:release_year', NULL),
        if(NOT is_deleted AND type NOT IN ('Movie', 'TV Show'), 'isin:type', NULL),
        if(NOT is_deleted AND listed_in IS NULL, 'not_null:listed_in', NULL),
        if(NOT is_deleted AND release_year IS NULL, 'not_null:release_year', NULL),
        if(show_id IS NULL, 'not_null:show_id', NULL),
        if(NOT is_deleted AND title IS NULL, 'not_null:title', NULL),
        if(NOT is_deleted AND type IS NULL, 'not_null:type', NULL)
    ) AS broken
    FROM title_changes
)
