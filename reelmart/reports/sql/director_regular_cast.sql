-- uses: title_directors, title_actors
SELECT
    director,
    (rank() OVER (PARTITION BY director ORDER BY count(*) DESC, actor))::INTEGER AS actor_rank,
    actor,
    count(*) AS n_titles
FROM title_directors JOIN title_actors USING (show_id)
WHERE director <> actor
GROUP BY director, actor
HAVING n_titles >= 2
QUALIFY actor_rank <= 3
