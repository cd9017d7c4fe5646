-- uses: cards_to_postings
SELECT element_id, title, salary, city, raw_text
FROM cards_to_postings
QUALIFY row_number() OVER (PARTITION BY raw_text ORDER BY element_id) = 1
