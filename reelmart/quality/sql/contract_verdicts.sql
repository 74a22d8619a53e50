-- Every delivered record with every rule, and whether it breaks the rule.
-- uses: delivery
SELECT record_id, show_id, unnest([
    {'rule': 'not_null', 'column_name': 'show_id', 'value': NULL, 'broken': show_id IS NULL},
    {'rule': 'not_null', 'column_name': 'type', 'value': NULL, 'broken': type IS NULL},
    {'rule': 'not_null', 'column_name': 'title', 'value': NULL, 'broken': title IS NULL},
    {'rule': 'not_null', 'column_name': 'release_year', 'value': NULL, 'broken': year IS NULL},
    {'rule': 'not_null', 'column_name': 'listed_in', 'value': NULL, 'broken': listed_in IS NULL},
    {'rule': 'unique', 'column_name': 'show_id', 'value': show_id, 'broken': n_copies > 1},
    {'rule': 'isin', 'column_name': 'type', 'value': type, 'broken': type NOT IN ('Movie', 'TV Show')},
    {'rule': 'in_range', 'column_name': 'release_year', 'value': year::TEXT, 'broken': year NOT BETWEEN 1900 AND 2100}
], recursive := true)
FROM (SELECT *, release_year AS year, count(show_id) OVER (PARTITION BY show_id) AS n_copies FROM delivery)
