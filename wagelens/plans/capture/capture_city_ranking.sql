-- uses: captured_raw_postings as raw_postings, city_salary_ranking
SELECT * FROM city_salary_ranking
