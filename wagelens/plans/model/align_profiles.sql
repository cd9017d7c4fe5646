-- uses: feature_catalog, coded_profiles
WITH wanted AS (
    SELECT DISTINCT profile_id, years, unnest(
        list_transform(offered, lambda skill: 'has_' || skill) || ['city_clean_' || city, 'degree_value_' || degree_code]
    ) AS feature_name
    FROM coded_profiles
)
SELECT profile_id, years AS exp_years,
    coalesce(list(feature_index ORDER BY feature_index) FILTER (feature_index IS NOT NULL), []) AS active_indexes,
    count(feature_index) FILTER (starts_with(feature_name, 'city_clean_')) = 0 AS unseen_city,
    count(feature_index) FILTER (starts_with(feature_name, 'degree_value_')) = 0 AS unseen_degree
FROM wanted LEFT JOIN feature_catalog USING (feature_name)
GROUP BY profile_id, years
