-- The typed but unvalidated delivery as a source for the models.
-- uses: coerce_types
SELECT incoming_titles.* REPLACE (coerce_types.release_year AS release_year), DATE '2025-02-01' AS as_of
FROM incoming_titles JOIN coerce_types USING (record_id)
