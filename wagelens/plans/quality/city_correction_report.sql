-- uses: resolve_city
SELECT city_clean, count(*) AS n_postings,
    count(*) FILTER (city = city_clean) AS n_same,
    count(*) FILTER (city <> city_clean AND contains(city, city_clean)) AS n_longer,
    count(city) - n_same - n_longer AS n_wrong,
    count(*) - count(city) AS n_missing
FROM raw_postings JOIN resolve_city USING (posting_id)
GROUP BY city_clean
