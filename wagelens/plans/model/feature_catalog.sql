-- uses: set_features
WITH features AS (
    SELECT 0 AS place, 'exp_years' AS feature_name
    UNION SELECT generate_subscripts(skill_list, 1), 'has_' || unnest(skill_list) FROM skill_names
    UNION SELECT 10, 'city_clean_' || city_clean FROM training_rows
    UNION SELECT 11, 'degree_value_' || degree_value FROM training_rows
)
SELECT (row_number() OVER (ORDER BY place, feature_name) - 1)::INT AS feature_index, feature_name,
    count(posting_id) AS n_nonzero
FROM features LEFT JOIN set_features USING (feature_name)
GROUP BY place, feature_name
