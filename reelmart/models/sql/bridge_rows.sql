-- The three bridges as one relation.
-- uses: bridge_title_genre, bridge_title_director, bridge_title_country
SELECT 'bridge_title_genre' AS table_name, title_key, genre_key AS value_key FROM bridge_title_genre
UNION ALL SELECT 'bridge_title_director', * FROM bridge_title_director
UNION ALL SELECT 'bridge_title_country', * FROM bridge_title_country
