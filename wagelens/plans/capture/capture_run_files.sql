-- uses: run_postings
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY element_id)::INT AS record_no,
    element_id, title, salary, city, raw_text
FROM run_postings
QUALIFY record_no <= 300
