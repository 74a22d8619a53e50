-- uses: title_countries
SELECT DISTINCT md5(country) AS country_key, country
FROM title_countries
