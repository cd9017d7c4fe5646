SELECT posting_id, NULL::BIGINT AS revision_id, title, salary, city, raw_text
FROM raw_postings ANTI JOIN posting_revisions USING (posting_id)
UNION ALL
SELECT posting_id, revision_id, title, salary, city, raw_text
FROM posting_revisions
QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY revised_at DESC, revision_id DESC) = 1 AND NOT withdrawn
