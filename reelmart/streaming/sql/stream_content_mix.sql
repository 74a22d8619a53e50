-- uses: content_mix_by_year on merged_titles
SELECT *
FROM content_mix_by_year_on_merged_titles
