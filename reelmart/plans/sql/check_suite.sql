-- uses: check_results on delivery
SELECT *
FROM check_results_on_delivery
