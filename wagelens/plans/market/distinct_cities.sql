-- uses: clean_postings
SELECT city_clean, row_number() OVER (ORDER BY city_clean)::INT AS sort_no, bool_or(degree_value > 0) AS known_to_model
FROM clean_postings
GROUP BY city_clean
