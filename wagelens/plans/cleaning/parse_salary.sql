-- uses: salary_figures
WITH amounts AS (
    SELECT posting_id,
        CASE salary_form
            WHEN 'yuan_range' THEN [a, b]
            WHEN 'range' THEN [a * 1000, least(b, 201) * 1000]
            WHEN 'single' THEN [v * 1000]
            WHEN 'fused' THEN [floor(v / 100) * 1000, v % 100 * 1000]
        END AS written,
        if(list_max(written) <= 200000, written, NULL) AS yuan
    FROM salary_figures
)
SELECT posting_id, list_min(yuan) AS min_salary, list_max(yuan) AS max_salary, (min_salary + max_salary) / 2 AS avg_salary
FROM amounts
