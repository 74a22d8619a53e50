-- Every source row with its date and duration parsed.
-- uses: source_titles
SELECT
    * RENAME (date_added AS date_text),
    coalesce(duration, rating) AS duration_text,
    try_strptime(
        regexp_extract(
            source_titles.date_added, '^[\s\v\p{Zs}]*([A-Za-z]+[\s\v]+\d\d?,[\s\v]+\d{4})[\s\v\p{Zs}]*$', 1
        ).replace('0000', ''),
        '%B %d, %Y'
    )::DATE AS date_added,
    if(contains(duration_text, 'min'), replace(duration_text, ' min', ''), NULL)
        .regexp_extract('^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS minutes_text,
    if(contains(duration_text, 'Season'), string_split(duration_text, ' ')[1], NULL)
        .regexp_extract('^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS seasons_text,
    TRY_CAST(minutes_text AS INTEGER) AS duration_minutes,
    TRY_CAST(seasons_text AS INTEGER) AS num_seasons
FROM source_titles
