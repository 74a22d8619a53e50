-- uses: export_breaches, contract_columns
SELECT export_date, rule, column_name, count(*) AS n_failures
FROM (
    SELECT export_date, rule, column_name FROM contract_columns
    UNION ALL
    SELECT export_date, breach[1], breach[2]
    FROM (SELECT export_date, string_split(unnest(breaches), ':') AS breach FROM export_breaches)
)
GROUP BY ALL
