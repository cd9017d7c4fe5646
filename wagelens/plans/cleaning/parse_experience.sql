SELECT posting_id,
    CASE
        WHEN regexp_matches(card, '\d+-\d+年') THEN
            (regexp_extract(card, '(\d+)-\d+年', 1)::DOUBLE + regexp_extract(card, '\d+-(\d+)年', 1)::DOUBLE) / 2
        WHEN regexp_matches(card, '应届|在校') THEN 0.5
        WHEN regexp_matches(card, '\d+年') THEN regexp_extract(card, '(\d+)年', 1)::DOUBLE
        ELSE 0
    END AS exp_years
FROM (SELECT posting_id, translate(raw_text, '０１２３４５６７８９', '0123456789') AS card FROM raw_postings)
