-- uses: clean_postings
WITH located AS (
    SELECT city_clean, avg_salary,
        regexp_replace(split_part(line, '·', 2), '^[\s\x0b\x85\pZ]+|[\s\x0b\x85\pZ]+$', '', 'g') AS district
    FROM clean_postings JOIN location_lines USING (posting_id)
    WHERE dotted
)
SELECT city_clean, district, count(*) AS n_postings, avg(avg_salary) AS mean_pay,
    row_number() OVER (PARTITION BY city_clean ORDER BY mean_pay DESC, district)::INT AS rank_no
FROM located
WHERE district <> ''
GROUP BY city_clean, district
HAVING n_postings > 1
