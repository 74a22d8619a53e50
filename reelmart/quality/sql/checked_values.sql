-- The values of every column that must not be null, as text.
-- uses: source_titles, staged_records, dim_genre, dim_director, dim_country
-- uses: bridge_title_genre, bridge_title_director, bridge_title_country
SELECT 'raw_titles' AS table_name, 'show_id' AS column_name, show_id AS value, record_id FROM source_titles
UNION ALL SELECT 'stg_titles', unnest(['show_id', 'type', 'title']), unnest([show_id, type, title]), record_id
    FROM staged_records
UNION ALL SELECT 'dim_title', unnest(['title_key', 'show_id']), unnest([title_key, show_id]), record_id
    FROM staged_records
UNION ALL SELECT 'dim_genre', unnest(['genre_key', 'genre']), unnest([genre_key, genre]), NULL
    FROM dim_genre
UNION ALL SELECT 'dim_director', unnest(['director_key', 'director']), unnest([director_key, director]), NULL
    FROM dim_director
UNION ALL SELECT 'dim_country', unnest(['country_key', 'country']), unnest([country_key, country]), NULL
    FROM dim_country
UNION ALL SELECT 'bridge_title_genre', unnest(['title_key', 'genre_key']), unnest([title_key, genre_key]), NULL
    FROM bridge_title_genre
UNION ALL SELECT 'bridge_title_director', unnest(['title_key', 'director_key']), unnest([title_key, director_key]), NULL
    FROM bridge_title_director
UNION ALL SELECT 'bridge_title_country', unnest(['title_key', 'country_key']), unnest([title_key, country_key]), NULL
    FROM bridge_title_country
