-- uses: export_dataset
WITH banded AS (
    SELECT city_clean AS city, degree_label AS degree, avg_salary,
        CASE WHEN exp_years < 1 THEN '0-1' WHEN exp_years < 3 THEN '1-3' WHEN exp_years < 5 THEN '3-5'
            WHEN exp_years < 10 THEN '5-10' ELSE '10+' END AS band
    FROM export_dataset
)
SELECT coalesce(city, 'all') AS city_clean, coalesce(degree, 'all') AS degree_label, coalesce(band, 'all') AS exp_band,
    count(*) AS n_postings, avg(avg_salary) AS mean_pay, median(avg_salary) AS median_pay
FROM banded
GROUP BY CUBE (city, degree, band)
HAVING n_postings > 0
