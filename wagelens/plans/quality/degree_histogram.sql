-- uses: clean_postings
SELECT degree_value, count(*) AS n_postings FROM clean_postings GROUP BY degree_value
