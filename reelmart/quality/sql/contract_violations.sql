-- uses: contract_verdicts
SELECT record_id, rule, column_name, show_id, value
FROM contract_verdicts
WHERE broken
