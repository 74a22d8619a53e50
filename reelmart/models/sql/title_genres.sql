-- uses: list_pieces
SELECT DISTINCT show_id, piece AS genre
FROM list_pieces
WHERE dimension = 'genre' AND piece <> ''
