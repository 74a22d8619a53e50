-- uses: title_wide
SELECT
    raw.type,
    count(*) AS raw_rows,
    count(*) - count(wide.show_id) AS dropped,
    count(wide.show_id) AS titles,
    titles - count(wide.date_added) AS undated,
    titles - count(genres) AS no_genre,
    titles - count(directors) AS no_director,
    count(countries) FILTER (NOT country_borrowed) AS own_country,
    count(countries) FILTER (country_borrowed) AS borrowed_country,
    titles - count(countries) AS no_country
FROM raw_titles raw LEFT JOIN title_wide wide ON raw.show_id = wide.show_id
GROUP BY raw.type
