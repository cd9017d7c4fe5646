-- uses: degree_histogram, salary_outlier_counts, degree_order_check
SELECT 'total_rows' AS measure, 'all' AS subject, count(*)::DOUBLE AS amount FROM clean_postings
UNION ALL SELECT 'no_degree_rows', 'all', count(*) FROM clean_postings WHERE degree_value = 0
UNION ALL SELECT 'eligible_rows', 'all', count(*) FROM clean_postings WHERE degree_value > 0
UNION ALL SELECT 'high_outliers', 'all', high_outliers FROM salary_outlier_counts
UNION ALL SELECT 'low_outliers', 'all', low_outliers FROM salary_outlier_counts
UNION ALL SELECT 'degree_rows', degree_value::VARCHAR, n_postings FROM degree_histogram
UNION ALL SELECT 'mean_pay', degree_value::VARCHAR, mean_pay FROM degree_salary_stats
UNION ALL SELECT 'median_pay', degree_value::VARCHAR, median_pay FROM degree_salary_stats
UNION ALL SELECT 'order_ok', higher_degree || '>' || (higher_degree - 1), order_ok::INT FROM degree_order_check
