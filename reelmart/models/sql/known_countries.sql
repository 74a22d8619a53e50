-- uses: list_pieces
SELECT show_id, piece AS country
FROM list_pieces
WHERE dimension = 'country'
