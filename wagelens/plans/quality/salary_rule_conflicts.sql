-- uses: salary_texts_both_ways as raw_postings, parse_salary
WITH readings AS (
    SELECT posting_id['id'] AS id, posting_id['is_repaired'] AS is_repaired, salary, avg_salary
    FROM raw_postings JOIN parse_salary USING (posting_id)
)
SELECT direct.salary, mended.salary AS repaired, direct.avg_salary AS direct_pay, mended.avg_salary AS repaired_pay,
    count(*) AS n_postings
FROM readings AS direct JOIN readings AS mended USING (id)
WHERE NOT direct.is_repaired AND mended.is_repaired AND direct_pay IS DISTINCT FROM repaired_pay
GROUP BY ALL
