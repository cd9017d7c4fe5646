-- uses: clean_postings
SELECT city_clean, degree_value, count(*) AS n_postings, avg(avg_salary) AS mean_pay, max(avg_salary) AS top_pay
FROM clean_postings
GROUP BY city_clean, degree_value
