-- uses: capture_postings, run_postings
SELECT DISTINCT element_id, run_id, page_id,
    element_id IN (SELECT element_id FROM select_cards) AS is_card,
    element_id IN (SELECT element_id FROM cards_to_postings) AS is_accepted,
    element_id IN (SELECT element_id FROM run_postings) AS is_new_to_run,
    element_id IN (SELECT element_id FROM capture_postings) AS is_first_found
FROM captured_elements
