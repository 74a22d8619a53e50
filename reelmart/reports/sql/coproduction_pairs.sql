-- uses: known_countries
WITH own AS (
    SELECT *, count(*) OVER (PARTITION BY country) AS n_own
    FROM (SELECT DISTINCT * FROM known_countries WHERE country <> '')
)
SELECT
    a.country AS country_a,
    b.country AS country_b,
    count(*) AS n_titles,
    n_titles / (a.n_own + b.n_own - n_titles) AS jaccard
FROM own a JOIN own b USING (show_id)
WHERE a.country < b.country
GROUP BY a.country, b.country, a.n_own, b.n_own
