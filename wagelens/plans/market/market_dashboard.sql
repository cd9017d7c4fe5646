-- uses: market_kpis, city_salary_ranking, degree_share, skill_premium
SELECT 'kpi' AS panel, unnest(['n_postings', 'mean_pay', 'median_pay', 'top_annual_10k', 'n_cities']) AS item,
    unnest([1, 2, 3, 4, 5]) AS item_no, unnest([n_postings, mean_pay, median_pay, top_annual_10k, n_cities])::DOUBLE AS amount
FROM market_kpis
UNION ALL SELECT 'city', city_clean, rank_no, mean_pay FROM city_salary_ranking
UNION ALL SELECT 'degree', degree_label, rank_no, posting_share FROM degree_share
UNION ALL SELECT 'skill', skill, rank_no, premium FROM skill_premium
