-- uses: dim_title, acquisition_lag, bridge_title_country
SELECT 'runtime_inclusive' AS check_name, show_id FROM dim_title
WHERE type = 'Movie' AND duration_minutes NOT BETWEEN 60 AND 180
UNION ALL
SELECT 'runtime_exclusive', show_id FROM dim_title WHERE type = 'Movie' AND duration_minutes NOT BETWEEN 61 AND 179
UNION ALL
SELECT 'year_in_lag', show_id FROM dim_title ANTI JOIN acquisition_lag ON release_year = release_decade
UNION ALL
SELECT 'added_before_release', show_id FROM dim_title WHERE year(date_added) < release_year
UNION ALL
SELECT 'no_country', show_id FROM dim_title ANTI JOIN bridge_title_country USING (title_key)
