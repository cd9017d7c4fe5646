-- uses: clean_postings
WITH boxes AS (
    SELECT degree_value, quantile_cont(avg_salary, 0.25) AS p25, median(avg_salary) AS p50,
        quantile_cont(avg_salary, 0.75) AS p75, p25 - 1.5 * (p75 - p25) AS low, p75 + 1.5 * (p75 - p25) AS high
    FROM clean_postings
    WHERE degree_value > 0
    GROUP BY degree_value
)
SELECT degree_value, ['大专', '本科', '硕士', '博士'][degree_value] AS degree_label, count(*) AS n_postings, p25, p50, p75,
    min(avg_salary) FILTER (avg_salary >= low) AS whisker_low,
    max(avg_salary) FILTER (avg_salary <= high) AS whisker_high,
    count(*) FILTER (avg_salary < low) AS n_low_outliers,
    count(*) FILTER (avg_salary > high) AS n_high_outliers
FROM clean_postings JOIN boxes USING (degree_value)
GROUP BY degree_value, p25, p50, p75
