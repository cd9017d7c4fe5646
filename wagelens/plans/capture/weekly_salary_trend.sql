-- uses: captured_raw_postings as raw_postings, clean_postings
WITH weeks AS (
    SELECT city_clean, date_trunc('week', make_timestamp(epoch_us(captured_at)))::DATE AS week_start,
        count(*) AS n_postings, median(avg_salary) AS median_pay
    FROM clean_postings JOIN (SELECT DISTINCT element_id, captured_at FROM captured_elements) ON element_id = posting_id
    GROUP BY ALL
)
SELECT weeks.*, earlier.median_pay AS previous_median_pay
FROM weeks LEFT JOIN weeks AS earlier
    ON earlier.city_clean = weeks.city_clean AND earlier.week_start = weeks.week_start - 7
