WITH elements AS (
    SELECT DISTINCT *,
        coalesce(list_contains(regexp_split_to_array(css_class, '[\s\x0b]+'), 'job-card-wrapper'), false) AS marked
    FROM captured_elements
)
SELECT element_id, run_id, page_id, text, ocr_salary, if(marked, 'class', 'fallback') AS found_by
FROM elements
QUALIFY marked
    OR (NOT bool_or(marked) OVER (PARTITION BY page_id) AND tag = 'li' AND contains(text, 'K') AND contains(text, '年'))
