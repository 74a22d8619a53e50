-- The raw table after each of the two incremental runs.
-- uses: source_titles, valid_changes
WITH runs(run_no, cutoff) AS (
    VALUES (1, TIMESTAMP '2025-01-15'), (2, TIMESTAMP 'infinity')
), winners AS (
    SELECT DISTINCT ON (run_no, show_id) *, 0::BIGINT AS record_id, DATE '2025-02-01' AS as_of
    FROM runs JOIN valid_changes ON extracted_at < cutoff
    ORDER BY changed_at DESC, change_id DESC
)
SELECT * FROM (SELECT run_no, source_titles.* FROM runs, source_titles) ANTI JOIN winners USING (run_no, show_id)
UNION ALL BY NAME
SELECT * EXCLUDE (cutoff, change_id, changed_at, extracted_at, is_deleted) FROM winners WHERE NOT is_deleted
