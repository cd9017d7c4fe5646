-- uses: feature_catalog
SELECT posting_id, exp_years, list(feature_index ORDER BY feature_index) AS active_indexes, avg_salary
FROM training_rows JOIN set_features USING (posting_id) JOIN feature_catalog USING (feature_name)
WHERE feature_index > 0
GROUP BY posting_id, exp_years, avg_salary
