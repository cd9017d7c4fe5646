-- uses: element_outcomes
SELECT run_id, page_id, row_number() OVER scans AS scan_no,
    count(*) FILTER (is_card) AS n_cards,
    count(*) FILTER (is_new_to_run) AS n_new,
    (sum(n_new) OVER scans)::BIGINT AS n_saved
FROM element_outcomes
GROUP BY run_id, page_id
WINDOW scans AS (PARTITION BY run_id ORDER BY page_id)
