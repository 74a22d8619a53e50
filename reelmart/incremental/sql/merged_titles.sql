-- The raw table after all changes, as a source for the models.
-- uses: merge_title_changes
SELECT *, 0::BIGINT AS record_id
FROM merge_title_changes
