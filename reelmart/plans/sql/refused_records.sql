-- uses: export_breaches
SELECT
    export_date,
    file_name,
    record_no,
    breach[1] AS rule,
    breach[2] AS column_name,
    show_id,
    CASE rule WHEN 'unique' THEN show_id WHEN 'isin' THEN type WHEN 'in_range' THEN release_year::TEXT END AS value
FROM (SELECT *, string_split(unnest(breaches), ':') AS breach FROM export_breaches)
WHERE breach[2] IS NULL OR list_contains(header, breach[2])
