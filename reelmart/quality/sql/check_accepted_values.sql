-- uses: staged_records on delivery
SELECT unnest(['stg_titles', 'dim_title']) AS table_name, type AS value, count(*) AS n_records
FROM staged_records_on_delivery
WHERE type NOT IN ('Movie', 'TV Show')
GROUP BY type
