SELECT record_id, show_id, type, title, count(*) OVER (PARTITION BY upper(title), type) AS n_records
FROM incoming_titles
QUALIFY record_id = first(record_id) OVER (PARTITION BY upper(title), type ORDER BY show_id NULLS LAST, record_id)
