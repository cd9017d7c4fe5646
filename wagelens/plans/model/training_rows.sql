-- uses: clean_postings
SELECT posting_id, exp_years, city_clean, degree_value,
    has_python, has_sql, has_excel, has_tableau, has_powerbi, has_spark, has_hadoop, has_machine_learning, has_java,
    avg_salary
FROM clean_postings
WHERE degree_value > 0 AND avg_salary < 50000
