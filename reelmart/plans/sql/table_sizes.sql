-- Every table with its layer, its row count, and the dimensions through which an analysis looks.
-- uses: source_titles, stg_titles, title_genres, title_directors, title_countries
-- uses: dim_title, dim_genre, dim_director, dim_country
-- uses: bridge_title_genre, bridge_title_director, bridge_title_country
-- uses: director_movie_tv_split, top_comedy_country, top_director_by_year, avg_duration_by_genre
-- uses: horror_comedy_directors, content_mix_by_year, acquisition_lag
SELECT 'raw_titles' AS table_name, 'raw' AS layer, []::VARCHAR[] AS dimensions, count(*) AS n_rows FROM source_titles
UNION ALL SELECT 'stg_titles', 'staging', [], count(*) FROM stg_titles
UNION ALL SELECT 'title_genres', 'intermediate', [], count(*) FROM title_genres
UNION ALL SELECT 'title_directors', 'intermediate', [], count(*) FROM title_directors
UNION ALL SELECT 'title_countries', 'intermediate', [], count(*) FROM title_countries
UNION ALL SELECT 'dim_title', 'marts', [], count(*) FROM dim_title
UNION ALL SELECT 'dim_genre', 'marts', [], count(*) FROM dim_genre
UNION ALL SELECT 'dim_director', 'marts', [], count(*) FROM dim_director
UNION ALL SELECT 'dim_country', 'marts', [], count(*) FROM dim_country
UNION ALL SELECT 'bridge_title_genre', 'marts', [], count(*) FROM bridge_title_genre
UNION ALL SELECT 'bridge_title_director', 'marts', [], count(*) FROM bridge_title_director
UNION ALL SELECT 'bridge_title_country', 'marts', [], count(*) FROM bridge_title_country
UNION ALL SELECT 'director_movie_tv_split', 'analysis', ['title', 'director'], count(*) FROM director_movie_tv_split
UNION ALL SELECT 'top_comedy_country', 'analysis', ['title', 'genre', 'country'], count(*) FROM top_comedy_country
UNION ALL SELECT 'top_director_by_year', 'analysis', ['title', 'director'], count(*) FROM top_director_by_year
UNION ALL SELECT 'avg_duration_by_genre', 'analysis', ['title', 'genre'], count(*) FROM avg_duration_by_genre
UNION ALL SELECT 'horror_comedy_directors', 'analysis', ['title', 'genre', 'director'], count(*)
    FROM horror_comedy_directors
UNION ALL SELECT 'content_mix_by_year', 'analysis', ['title'], count(*) FROM content_mix_by_year
UNION ALL SELECT 'acquisition_lag', 'analysis', ['title'], count(*) FROM acquisition_lag
