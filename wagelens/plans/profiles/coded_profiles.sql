SELECT profile_id, city, coalesce(list_position(['大专', '本科', '硕士', '博士'], degree), 0) AS degree_code,
    if(isfinite(exp_years), exp_years, 0) AS years, coalesce(skills, []) AS offered
FROM candidate_profiles
