-- uses: clean_postings
WITH shapes AS (
    SELECT *, regexp_extract(
        string_split(raw_text, chr(10))[2], '^([\x{E031}-\x{E03A}]+)-([\x{E031}-\x{E03A}]+)K', ['low', 'high']
    ) AS shown
    FROM clean_postings
)
SELECT posting_id, salary, min_salary, max_salary,
    length(shown['low'])::INT AS low_digits, length(shown['high'])::INT AS high_digits
FROM shapes
WHERE low_digits > 0 AND (
    min_salary = max_salary
    OR low_digits <> length(floor(min_salary / 1000)::INT::VARCHAR)
    OR high_digits <> length(floor(max_salary / 1000)::INT::VARCHAR)
)
