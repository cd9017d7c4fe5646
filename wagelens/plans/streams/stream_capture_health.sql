-- uses: select_cards, repair_salary_text
SELECT date_trunc('hour', make_timestamp(epoch_us(captured_at))) AS hour_start, count(*) AS n_elements,
    count(*) FILTER (found_by = 'class') AS n_marked,
    count(*) FILTER (found_by = 'class' AND salary IS NULL) AS n_unreadable,
    n_unreadable / nullif(n_marked, 0) AS unreadable_share
FROM (SELECT DISTINCT element_id, captured_at FROM captured_elements)
JOIN repair_salary_text USING (element_id)
LEFT JOIN select_cards USING (element_id)
GROUP BY hour_start
