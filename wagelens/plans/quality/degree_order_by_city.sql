-- uses: stream_market_totals as segments
SELECT city_clean, high.degree_value AS higher_degree, low.n_postings AS n_lower, high.n_postings AS n_higher,
    low.mean_pay AS lower_mean_pay, high.mean_pay AS higher_mean_pay, high.mean_pay > low.mean_pay AS order_ok
FROM segments AS low JOIN segments AS high USING (city_clean)
WHERE high.degree_value IN (2, 3) AND high.degree_value = low.degree_value + 1
