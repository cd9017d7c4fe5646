-- uses: parse_salary
WITH readings AS (
    SELECT regexp_extract(
            string_split(raw_text, chr(10))[2], '^([\x{E031}-\x{E03A}]+)-([\x{E031}-\x{E03A}]+)K', ['low', 'high']
        ) AS shown,
        floor(min_salary / 1000)::INT::VARCHAR AS low, floor(max_salary / 1000)::INT::VARCHAR AS high
    FROM raw_postings JOIN parse_salary USING (posting_id)
    WHERE min_salary <> max_salary
), votes AS (
    SELECT glyph, digit::INT AS digit, count(*) AS n
    FROM (
        SELECT unnest(string_split(shown['low'] || shown['high'], '')) AS glyph,
            unnest(string_split(low || high, '')) AS digit
        FROM readings
        WHERE length(shown['low']) = length(low) AND length(shown['high']) = length(high)
    )
    GROUP BY ALL
)
SELECT glyph, digit, (sum(n) OVER (PARTITION BY glyph))::BIGINT AS n_readings, n / n_readings AS agreement
FROM votes
QUALIFY row_number() OVER (PARTITION BY glyph ORDER BY n DESC, digit) = 1
