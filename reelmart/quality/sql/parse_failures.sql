-- uses: staged_records
SELECT problem, raw_text, count(*) AS n_titles
FROM (
    SELECT 'bad_date' AS problem, date_text AS raw_text FROM staged_records
    WHERE date_text IS NOT NULL AND date_added IS NULL
    UNION ALL
    SELECT 'bad_duration', duration FROM staged_records
    WHERE duration IS NOT NULL AND coalesce(duration_minutes, num_seasons) IS NULL
    UNION ALL
    SELECT 'duration_in_rating', rating FROM staged_records
    WHERE duration IS NULL AND coalesce(duration_minutes, num_seasons) IS NOT NULL
    UNION ALL
    SELECT 'wrong_unit', duration_text FROM staged_records
    WHERE CASE type WHEN 'Movie' THEN num_seasons WHEN 'TV Show' THEN duration_minutes END IS NOT NULL
)
GROUP BY ALL
