-- uses: degree_salary_stats
SELECT high.degree_value AS higher_degree, low.n_postings AS n_lower, high.n_postings AS n_higher,
    low.mean_pay AS lower_mean_pay, high.mean_pay AS higher_mean_pay, high.mean_pay > low.mean_pay AS order_ok
FROM degree_salary_stats AS low JOIN degree_salary_stats AS high ON high.degree_value = low.degree_value + 1
WHERE high.degree_value IN (2, 3)
