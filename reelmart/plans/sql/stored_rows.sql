-- Every row of the raw table, the star and the analyses, as text.
-- uses: source_titles, dim_title, dim_genre, dim_director, dim_country
-- uses: bridge_title_genre, bridge_title_director, bridge_title_country
-- uses: director_movie_tv_split, top_comedy_country, top_director_by_year, avg_duration_by_genre
-- uses: horror_comedy_directors, content_mix_by_year, acquisition_lag
SELECT 'raw_titles' AS table_name, stored::TEXT AS content
FROM (SELECT * EXCLUDE (record_id, as_of) FROM source_titles) stored
UNION ALL SELECT 'dim_title', stored::TEXT FROM dim_title stored
UNION ALL SELECT 'dim_genre', stored::TEXT FROM dim_genre stored
UNION ALL SELECT 'dim_director', stored::TEXT FROM dim_director stored
UNION ALL SELECT 'dim_country', stored::TEXT FROM dim_country stored
UNION ALL SELECT 'bridge_title_genre', stored::TEXT FROM bridge_title_genre stored
UNION ALL SELECT 'bridge_title_director', stored::TEXT FROM bridge_title_director stored
UNION ALL SELECT 'bridge_title_country', stored::TEXT FROM bridge_title_country stored
UNION ALL SELECT 'director_movie_tv_split', stored::TEXT FROM director_movie_tv_split stored
UNION ALL SELECT 'top_comedy_country', stored::TEXT FROM top_comedy_country stored
UNION ALL SELECT 'top_director_by_year', stored::TEXT FROM top_director_by_year stored
UNION ALL SELECT 'avg_duration_by_genre', stored::TEXT FROM avg_duration_by_genre stored
UNION ALL SELECT 'horror_comedy_directors', stored::TEXT FROM horror_comedy_directors stored
UNION ALL SELECT 'content_mix_by_year', stored::TEXT FROM content_mix_by_year stored
UNION ALL SELECT 'acquisition_lag', stored::TEXT FROM acquisition_lag stored
