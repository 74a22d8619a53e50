-- uses: dim_title, title_directors
SELECT
    director,
    count(*) FILTER (type = 'Movie') AS no_of_movies,
    count(*) FILTER (type = 'TV Show') AS no_of_tv_shows
FROM title_directors JOIN dim_title USING (show_id)
GROUP BY director
HAVING min(type) <> max(type)
