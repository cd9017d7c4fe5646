-- uses: training_rows
SELECT posting_id, unnest(
    if(exp_years <> 0, ['exp_years'], [])
    || list_transform(mentioned, lambda skill: 'has_' || skill)
    || ['city_clean_' || city_clean, 'degree_value_' || degree_value]
) AS feature_name
FROM training_rows JOIN mentioned_skills USING (posting_id)
