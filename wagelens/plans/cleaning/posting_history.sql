-- uses: posting_versions as raw_postings, clean_postings
SELECT version_of AS posting_id,
    (row_number() OVER (PARTITION BY version_of ORDER BY valid_from NULLS FIRST))::INT AS version_no,
    revision_id, valid_from, valid_to, clean_postings.* EXCLUDE (posting_id)
FROM clean_postings JOIN raw_postings USING (posting_id)
WHERE NOT withdrawn AND coalesce(valid_from < valid_to, true)
