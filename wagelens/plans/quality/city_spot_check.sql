-- uses: clean_postings
SELECT row_number() OVER (ORDER BY posting_id)::INT AS row_no, posting_id, city_clean, raw_text
FROM (SELECT * FROM clean_postings ORDER BY posting_id DESC LIMIT 5)
