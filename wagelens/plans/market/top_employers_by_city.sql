-- uses: clean_postings
WITH employers AS (
    SELECT posting_id, list(line ORDER BY line_no)[-2] AS employer
    FROM card_lines
    WHERE line <> ''
    GROUP BY posting_id
    HAVING count(*) >= 6
)
SELECT city_clean, employer, count(*) AS n_postings, n_postings / max(n_in_city) AS city_share,
    avg(avg_salary) AS mean_pay,
    row_number() OVER (PARTITION BY city_clean ORDER BY n_postings DESC, employer)::INT AS rank_no
FROM (SELECT *, count(*) OVER (PARTITION BY city_clean) AS n_in_city FROM clean_postings) JOIN employers USING (posting_id)
GROUP BY city_clean, employer
QUALIFY rank_no <= 10
