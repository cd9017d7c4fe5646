-- uses: clean_postings
SELECT city_clean, degree_value, exp_years, avg_salary, skill, list_contains(mentioned, skill) AS has_skill
FROM clean_postings JOIN mentioned_skills USING (posting_id), (SELECT unnest(skill_list) AS skill FROM skill_names)
