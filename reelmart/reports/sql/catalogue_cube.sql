-- uses: dim_title, title_genres, title_countries
SELECT type, genre, country, count(*) AS n_titles, coalesce(sum(duration_minutes), 0)::BIGINT AS total_minutes
FROM (
    SELECT type, genre, country, duration_minutes
    FROM dim_title LEFT JOIN title_genres USING (show_id) LEFT JOIN title_countries USING (show_id)
    GROUP BY show_id, duration_minutes, CUBE (type, genre, country)
    HAVING (genre IS NOT NULL OR grouping(genre) = 1) AND (country IS NOT NULL OR grouping(country) = 1)
)
GROUP BY ALL
