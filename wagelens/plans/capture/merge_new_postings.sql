-- uses: capture_postings
SELECT 'stored' AS origin, posting_id AS source_id, title, salary, city, raw_text FROM raw_postings
UNION ALL
SELECT 'captured', element_id, title, salary, city, raw_text
FROM capture_postings ANTI JOIN raw_postings USING (raw_text)
