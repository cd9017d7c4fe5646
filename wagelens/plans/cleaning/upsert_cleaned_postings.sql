-- uses: revised_raw_postings as raw_postings, clean_postings
SELECT posting_id, revision_id, clean_postings.* EXCLUDE (posting_id)
FROM clean_postings JOIN raw_postings USING (posting_id)
