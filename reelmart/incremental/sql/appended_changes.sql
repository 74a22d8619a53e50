-- The changes that bring a new title, as a source for the models.
-- uses: valid_changes
SELECT DISTINCT ON (upper(title), type) *, change_id AS record_id
FROM (
    SELECT DISTINCT ON (show_id) *
    FROM valid_changes ANTI JOIN raw_titles USING (show_id)
    WHERE NOT is_deleted
    ORDER BY extracted_at, change_id
) candidate
WHERE NOT EXISTS (FROM raw_titles raw WHERE upper(raw.title) = upper(candidate.title) AND raw.type = candidate.type)
ORDER BY extracted_at, change_id
