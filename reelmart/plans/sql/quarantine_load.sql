-- uses: contract_verdicts
SELECT
    record_id,
    show_id,
    if(bool_or(broken), 'quarantine', 'raw') AS destination,
    string_agg(rule || ':' || column_name, ',' ORDER BY rule, column_name) FILTER (broken) AS reasons
FROM contract_verdicts
GROUP BY ALL
