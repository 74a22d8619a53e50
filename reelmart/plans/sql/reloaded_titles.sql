-- The raw table after a reload, as a source for the models. It stays as it was if no export is accepted.
-- uses: newest_export, accepted_exports, source_titles
SELECT * FROM newest_export
UNION ALL BY NAME
SELECT * FROM source_titles WHERE NOT EXISTS (FROM accepted_exports)
