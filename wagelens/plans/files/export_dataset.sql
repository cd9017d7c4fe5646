-- uses: clean_postings
SELECT posting_id, title, city_clean, degree_label, exp_years, min_salary, max_salary, avg_salary, skill_tags, raw_text
FROM clean_postings JOIN parse_degree USING (posting_id) JOIN skill_flags USING (posting_id)
