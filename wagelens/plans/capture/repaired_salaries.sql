WITH texts AS (
    SELECT ocr_salary AS original FROM captured_elements
    UNION
    SELECT salary FROM raw_postings
), parts AS (
    SELECT original,
        upper(regexp_replace(original, '[^\pL\pN.-]', '', 'g')) AS kept,
        regexp_extract(kept, '[0-9０-９]+-[0-9０-９]+K') AS stretch,
        regexp_extract(kept, '^([0-9０-９]+)K', 1) AS digits,
        translate(digits, '０１２３４５６７８９', '0123456789') AS plain
    FROM texts
)
SELECT original,
    CASE
        WHEN stretch <> '' THEN stretch
        WHEN try_cast(plain AS DOUBLE) > 100 AND length(digits) IN (3, 4)
            AND try_cast(plain[:-3] AS INT) < try_cast(plain[-2:] AS INT)
            THEN digits[:-3] || '-' || digits[-2:] || 'K'
        WHEN try_cast(plain AS DOUBLE) <= 200 THEN kept
    END AS repaired
FROM parts
