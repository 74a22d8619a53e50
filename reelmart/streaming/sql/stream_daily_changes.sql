SELECT
    changed_at::DATE AS change_date,
    count(*) AS n_changes,
    count(*) FILTER (is_deleted) AS n_deletes,
    count(DISTINCT show_id) AS n_titles,
    count(*) FILTER (extracted_at > changed_at + INTERVAL 24 HOURS) AS n_late
FROM (SELECT DISTINCT * FROM title_changes)
GROUP BY ALL
