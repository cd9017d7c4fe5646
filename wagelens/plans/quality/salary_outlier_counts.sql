-- uses: parse_salary
SELECT count(*) FILTER (avg_salary > 50000) AS high_outliers, count(*) FILTER (avg_salary < 2000) AS low_outliers
FROM parse_salary
