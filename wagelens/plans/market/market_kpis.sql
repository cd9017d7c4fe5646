-- uses: clean_postings
SELECT count(*) AS n_postings, floor(avg(avg_salary))::BIGINT AS mean_pay, floor(median(avg_salary))::BIGINT AS median_pay,
    floor(max(avg_salary) * 14 / 10000)::BIGINT AS top_annual_10k, count(DISTINCT city_clean) AS n_cities
FROM clean_postings
