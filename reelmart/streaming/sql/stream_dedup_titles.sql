SELECT show_id, type, title, release_year, count(*) OVER copies AS n_records
FROM raw_titles
WINDOW copies AS (PARTITION BY upper(title), type)
QUALIFY show_id = min(show_id) OVER copies
