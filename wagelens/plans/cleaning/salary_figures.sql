SELECT posting_id, translate(salary, '０１２３４５６７８９', '0123456789') AS plain,
    regexp_extract(plain, '(\d+)[\s\x0b\x85\pZ]*-[\s\x0b\x85\pZ]*(\d+)', ['a', 'b']) AS ends,
    try_cast(ends['a'] AS DOUBLE) AS a,
    try_cast(ends['b'] AS DOUBLE) AS b,
    try_cast(regexp_extract(plain, '\d+') AS DOUBLE) AS v,
    CASE
        WHEN salary IS NULL THEN 'missing'
        WHEN v IS NULL THEN 'no_digits'
        WHEN a > 1000 THEN 'yuan_range'
        WHEN a IS NOT NULL THEN 'range'
        WHEN v <= 200 THEN 'single'
        WHEN v <= 9999 THEN 'fused'
        ELSE 'too_large'
    END AS salary_form
FROM raw_postings
