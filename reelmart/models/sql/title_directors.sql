-- uses: list_pieces
SELECT DISTINCT show_id, piece AS director
FROM list_pieces
WHERE dimension = 'director' AND piece <> ''
