-- The rows that the models are built on, with a tie-breaker and the day that checks take for today.
SELECT *, 0::BIGINT AS record_id, DATE '2025-02-01' AS as_of
FROM raw_titles
