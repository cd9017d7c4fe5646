-- uses: cards_to_postings
SELECT *
FROM cards_to_postings
QUALIFY row_number() OVER (PARTITION BY run_id, raw_text ORDER BY element_id) = 1
