-- uses: contract_violations
SELECT rule, column_name, count(record_id) AS n_failures
FROM (
    VALUES
        ('not_null', 'show_id'), ('not_null', 'type'), ('not_null', 'title'), ('not_null', 'release_year'),
        ('not_null', 'listed_in'), ('unique', 'show_id'), ('isin', 'type'), ('in_range', 'release_year')
) rules (rule, column_name)
LEFT JOIN contract_violations USING (rule, column_name)
GROUP BY ALL
