-- uses: capture_postings
SELECT row_number() OVER (ORDER BY element_id)::INT AS record_no, *
FROM capture_postings
QUALIFY record_no <= 300
