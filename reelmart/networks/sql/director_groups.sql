-- uses: title_directors, codirectors
WITH RECURSIVE reach (origin, director) AS (
    SELECT DISTINCT director, director FROM title_directors
    UNION
    SELECT origin, partner FROM reach JOIN codirectors USING (director) WHERE origin < partner
), named AS (
    SELECT director, min(origin) AS group_name FROM reach GROUP BY ALL
), sizes AS (
    SELECT group_name, count(DISTINCT director) AS group_size, count(DISTINCT show_id) AS group_titles
    FROM named JOIN title_directors USING (director)
    GROUP BY ALL
)
SELECT director, group_name, group_size, group_titles
FROM named JOIN sizes USING (group_name)
