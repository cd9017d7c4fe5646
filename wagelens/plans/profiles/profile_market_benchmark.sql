-- uses: clean_postings, coded_profiles
SELECT profile_id, count(avg_salary) AS n_postings, avg(avg_salary) AS mean_pay, median(avg_salary) AS median_pay
FROM coded_profiles AS profile LEFT JOIN clean_postings
    ON profile.city = city_clean AND degree_code = degree_value AND degree_value > 0 AND abs(exp_years - years) <= 1
GROUP BY profile_id
