-- uses: clean_postings
SELECT city_clean, count(*) AS n_postings, avg(avg_salary) AS mean_pay,
    count(*) FILTER (is_first) AS n_unique, avg(avg_salary) FILTER (is_first) AS unique_mean_pay
FROM (
    SELECT *, raw_text IS NULL OR posting_id = min(posting_id) OVER (PARTITION BY raw_text) AS is_first
    FROM clean_postings
)
GROUP BY city_clean
