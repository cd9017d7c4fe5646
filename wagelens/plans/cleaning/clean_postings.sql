-- uses: resolve_city, parse_salary, parse_experience, parse_degree, skill_flags
SELECT posting_id, title, salary, city_clean AS city, raw_text, city_clean AS real_city, city_clean,
    min_salary, max_salary, avg_salary, exp_years, degree_value,
    has_python, has_sql, has_excel, has_tableau, has_powerbi, has_spark, has_hadoop, has_machine_learning, has_java
FROM raw_postings
JOIN resolve_city USING (posting_id)
JOIN parse_salary USING (posting_id)
JOIN parse_experience USING (posting_id)
JOIN parse_degree USING (posting_id)
JOIN skill_flags USING (posting_id)
WHERE avg_salary > 2000 AND avg_salary < 50000
