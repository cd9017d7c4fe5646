-- uses: clean_postings, coded_profiles
SELECT profile_id, row_number() OVER (PARTITION BY profile_id ORDER BY avg_salary DESC, posting_id)::INT AS rank_no,
    posting_id, avg_salary
FROM clean_postings JOIN mentioned_skills USING (posting_id) JOIN coded_profiles AS profile ON profile.city = city_clean
WHERE degree_value <= degree_code AND exp_years <= years AND list_has_all(offered, mentioned)
QUALIFY rank_no <= 3
