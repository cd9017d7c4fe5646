-- uses: clean_postings
SELECT city_clean, count(*) AS n_postings, avg(avg_salary) AS mean_pay,
    row_number() OVER (ORDER BY mean_pay, city_clean)::INT AS rank_no
FROM clean_postings
GROUP BY city_clean
HAVING n_postings > 1
