-- Every version of every record, with all of its columns.
-- uses: valid_changes
WITH events AS (
    SELECT *, if(is_deleted, NULL, [
        type, title, director, cast_members, country, date_added,
        release_year::TEXT, rating, duration, listed_in, description
    ]) AS state
    FROM (
        FROM raw_titles
        UNION ALL BY NAME
        (SELECT DISTINCT ON (show_id, changed_at) * FROM valid_changes ORDER BY change_id DESC)
    )
), effective AS (
    FROM events
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY show_id ORDER BY changed_at NULLS FIRST)
)
SELECT
    show_id,
    (count(state) OVER history)::INTEGER AS version_no,
    changed_at AS valid_from,
    lead(changed_at) OVER history AS valid_to,
    type, title, director, cast_members, country, date_added, release_year, rating, duration, listed_in, description
FROM effective
WINDOW history AS (PARTITION BY show_id ORDER BY changed_at NULLS FIRST)
QUALIFY state IS NOT NULL
