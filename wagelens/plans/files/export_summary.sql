-- uses: export_dataset
SELECT degree_label, avg(avg_salary) AS mean_pay, row_number() OVER (ORDER BY mean_pay, degree_label)::INT AS rank_no,
    (SELECT count(*) FROM export_dataset) AS n_exported,
    (SELECT floor(avg(avg_salary))::BIGINT FROM export_dataset) AS overall_mean_pay
FROM export_dataset
GROUP BY degree_label
