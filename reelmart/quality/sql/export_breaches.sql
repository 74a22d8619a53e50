-- Every exported record with the rules that it breaks, written as rule:column.
-- uses: typed_rows
SELECT export_date, file_name, record_no, header, show_id, type, release_year, list_distinct([
    if(too_long, 'too_long', NULL),
    if(show_id IS NULL, 'not_null:show_id', NULL),
    if(type IS NULL, 'not_null:type', NULL),
    if(title IS NULL, 'not_null:title', NULL),
    if(release_year IS NULL, 'not_null:release_year', NULL),
    if(listed_in IS NULL, 'not_null:listed_in', NULL),
    if(type NOT IN ('Movie', 'TV Show'), 'isin:type', NULL),
    if(release_year NOT BETWEEN 1900 AND 2100, 'in_range:release_year', NULL),
    if(count(show_id) OVER (PARTITION BY export_date, show_id) > 1, 'unique:show_id', NULL)
]) AS breaches
FROM typed_rows
