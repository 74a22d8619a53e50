-- uses: dim_title, title_directors, title_genres
WITH releases AS (
    SELECT
        director,
        release_year,
        release_year - lag(release_year) OVER (PARTITION BY director ORDER BY release_year) AS gap
    FROM title_directors JOIN dim_title USING (show_id)
), main_genres AS (
    SELECT DISTINCT ON (director) director, genre AS main_genre
    FROM title_directors JOIN title_genres USING (show_id)
    GROUP BY director, genre
    ORDER BY count(*) DESC, genre
)
SELECT
    director,
    count(*) AS n_titles,
    min(release_year) AS first_year,
    max(release_year) AS last_year,
    nullif(max(gap), 0) AS longest_gap,
    main_genre
FROM releases LEFT JOIN main_genres USING (director)
GROUP BY ALL
