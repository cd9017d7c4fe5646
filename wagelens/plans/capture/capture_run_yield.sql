-- uses: element_outcomes
SELECT run_id, count(DISTINCT page_id) AS n_pages, count(*) AS n_elements,
    count(*) FILTER (is_card) AS n_cards,
    count(*) FILTER (is_card AND NOT is_accepted) AS n_rejected,
    count(*) FILTER (is_new_to_run) AS n_postings,
    count(*) FILTER (is_accepted AND NOT is_new_to_run) AS n_repeats,
    count(*) FILTER (is_first_found) AS n_first_found
FROM element_outcomes
GROUP BY run_id
