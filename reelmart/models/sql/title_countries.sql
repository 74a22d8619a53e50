-- uses: known_countries, backfill_countries
SELECT DISTINCT show_id, country
FROM (FROM known_countries UNION ALL BY NAME FROM backfill_countries)
WHERE country <> ''
