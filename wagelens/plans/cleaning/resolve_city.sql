-- uses: location_lines
SELECT posting_id, coalesce(place, '未知') AS city_clean
FROM raw_postings LEFT JOIN location_lines USING (posting_id)
