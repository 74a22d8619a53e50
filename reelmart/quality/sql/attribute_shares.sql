-- The share of each value of the attributes that are watched for drift.
-- uses: parsed_records
WITH lists AS (
    SELECT attribute, list_distinct([
        nullif(regexp_replace(piece, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') FOR piece IN string_split(packed, ',')
    ]) AS members
    FROM (SELECT unnest(['genre', 'country']) AS attribute, unnest([listed_in, country]) AS packed FROM parsed_records)
), mentions AS (
    SELECT attribute, unnest(if(len(members) > 0, members, [NULL])) AS value FROM lists
    UNION ALL SELECT 'type', type FROM parsed_records
    UNION ALL SELECT 'rating', rating FROM parsed_records
    UNION ALL SELECT 'release_year', release_year::TEXT FROM parsed_records
    UNION ALL SELECT 'year_added', year(date_added)::TEXT FROM parsed_records
    UNION ALL
    SELECT 'duration_unit', if(duration_minutes IS NOT NULL, 'minutes', if(num_seasons IS NOT NULL, 'seasons', NULL))
    FROM parsed_records
)
SELECT attribute, coalesce(value, '(none)') AS value, count(*) / sum(count(*)) OVER (PARTITION BY attribute) AS share
FROM mentions
GROUP BY 1, 2
