-- uses: titles_after_runs
SELECT * EXCLUDE (run_no)
FROM titles_after_runs
WHERE run_no = 1
