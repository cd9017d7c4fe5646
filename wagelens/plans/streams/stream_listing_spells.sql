-- uses: select_cards
WITH sightings AS (
    SELECT text AS raw_text, element_id, epoch_us(captured_at) AS micros,
        micros - lag(micros) OVER (PARTITION BY text ORDER BY micros, element_id) > 168 * 3600000000 AS comes_back
    FROM select_cards JOIN (SELECT DISTINCT element_id, captured_at FROM captured_elements) USING (element_id)
    WHERE found_by = 'class' AND text IS NOT NULL
)
SELECT raw_text, make_timestamp(min(micros)) AS first_seen, make_timestamp(max(micros)) AS last_seen,
    count(*) AS n_sightings
FROM (SELECT *, count(*) FILTER (comes_back) OVER (PARTITION BY raw_text ORDER BY micros) AS spell_no FROM sightings)
GROUP BY raw_text, spell_no
