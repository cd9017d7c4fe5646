-- uses: parse_salary
SELECT salary_form, count(*) AS n_postings, count(avg_salary) AS n_parsed,
    count(*) FILTER (avg_salary > 2000 AND avg_salary < 50000) AS n_kept,
    avg(avg_salary) FILTER (avg_salary > 2000 AND avg_salary < 50000) AS mean_pay
FROM salary_figures JOIN parse_salary USING (posting_id)
GROUP BY salary_form
