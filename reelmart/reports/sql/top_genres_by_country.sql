-- uses: catalogue_cube
SELECT
    country,
    type,
    (rank() OVER (PARTITION BY country, type ORDER BY cell.n_titles DESC, cell.genre))::INTEGER AS genre_rank,
    cell.genre,
    cell.n_titles,
    cell.n_titles / total.n_titles AS share
FROM catalogue_cube cell JOIN catalogue_cube total USING (country, type)
WHERE cell.genre IS NOT NULL AND total.genre IS NULL
QUALIFY genre_rank <= 3
