-- uses: clean_postings
WITH places AS (
    SELECT posting_id, contains(line, '·') AND contains(split_part(line, '·', 1), city) AS dotted,
        if(dotted, split_part(line, '·', 1), city) AS place
    FROM card_lines JOIN city_names ON city <> '' AND contains(line, city)
    WHERE dotted OR NOT regexp_matches(line, '公司|科技|集团|银行|软件|服务|中心|大学|厂|局')
    QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY line_no DESC, dotted DESC, city_id) = 1
), relocated AS (
    SELECT coalesce(place, '未知') AS city, city_clean, avg_salary FROM clean_postings LEFT JOIN places USING (posting_id)
)
SELECT city, count(*) AS n_postings, count(*) FILTER (city <> city_clean) AS n_changed, avg(avg_salary) AS mean_pay,
    row_number() OVER (ORDER BY mean_pay, city)::INT AS rank_no
FROM relocated
GROUP BY city
HAVING n_postings > 1
