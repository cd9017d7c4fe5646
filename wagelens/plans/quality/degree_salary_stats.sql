-- uses: clean_postings
SELECT degree_value, count(*) AS n_postings, avg(avg_salary) AS mean_pay, median(avg_salary) AS median_pay,
    ['大专', '本科', '硕士', '博士'][degree_value] AS degree_label
FROM clean_postings
WHERE degree_value > 0
GROUP BY degree_value
