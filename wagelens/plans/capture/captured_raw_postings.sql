-- uses: capture_postings
SELECT element_id AS posting_id, title, salary, city, raw_text FROM capture_postings
