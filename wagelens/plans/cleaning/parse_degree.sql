SELECT posting_id,
    CASE
        WHEN raw_text LIKE '%学历不限%' OR (raw_text LIKE '%学历要求%' AND raw_text LIKE '%不限%') THEN 0
        WHEN raw_text LIKE '%博士%' THEN 4
        WHEN raw_text LIKE '%硕士%' THEN 3
        WHEN raw_text LIKE '%本科%' THEN 2
        WHEN raw_text LIKE '%大专%' THEN 1
        ELSE 0
    END AS degree_value,
    ['学历不限', '大专', '本科', '硕士', '博士'][degree_value + 1] AS degree_label
FROM raw_postings
