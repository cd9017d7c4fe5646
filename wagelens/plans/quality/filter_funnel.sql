-- uses: clean_postings
WITH stages (stage_no, stage, rows_in, rows_kept) AS (
    SELECT 1, 'salary_parsed', count(*), count(avg_salary) FROM parse_salary
    UNION ALL SELECT 2, 'salary_band', count(avg_salary), (SELECT count(*) FROM clean_postings) FROM parse_salary
    UNION ALL SELECT 3, 'degree_stated', count(*), count(*) FILTER (degree_value > 0) FROM clean_postings
)
SELECT *, rows_in - rows_kept AS rows_dropped, rows_kept >= 10 AS enough_to_train FROM stages
