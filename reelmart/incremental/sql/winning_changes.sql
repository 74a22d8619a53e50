-- The latest valid change of each id, also usable as a source for the models.
-- uses: valid_changes
SELECT DISTINCT ON (show_id) *, change_id AS record_id
FROM valid_changes
ORDER BY changed_at DESC, change_id DESC
