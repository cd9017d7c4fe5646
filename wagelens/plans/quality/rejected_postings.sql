-- uses: parse_salary
SELECT posting_id, title, salary, avg_salary,
    CASE WHEN salary IS NULL THEN 'missing' WHEN avg_salary IS NULL THEN 'unparsed'
        WHEN avg_salary <= 2000 THEN 'too_low' WHEN avg_salary >= 50000 THEN 'too_high' END AS reason
FROM raw_postings JOIN parse_salary USING (posting_id)
WHERE reason IS NOT NULL
