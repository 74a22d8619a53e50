-- uses: title_versions
SELECT show_id, version_no, valid_from, valid_to, title, director, country, rating, listed_in
FROM title_versions
