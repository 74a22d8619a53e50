-- Both directions of every pair of directors who share a title.
-- uses: title_directors
SELECT DISTINCT a.director, b.director AS partner
FROM title_directors a JOIN title_directors b USING (show_id)
WHERE a.director <> b.director
