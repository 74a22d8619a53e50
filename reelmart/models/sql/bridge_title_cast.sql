-- uses: title_actors
SELECT
    md5(show_id) AS title_key,
    md5(actor) AS actor_key,
    actor,
    (rank() OVER (PARTITION BY show_id ORDER BY first_place))::INTEGER AS billing_order
FROM title_actors
