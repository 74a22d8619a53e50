-- uses: list_pieces
SELECT show_id, piece AS actor, min(place) AS first_place
FROM list_pieces
WHERE dimension = 'actor' AND piece <> ''
GROUP BY ALL
