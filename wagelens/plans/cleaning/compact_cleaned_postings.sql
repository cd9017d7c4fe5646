-- uses: upsert_cleaned_postings
WITH latest AS (
    SELECT posting_id, revision_id, revised_at
    FROM posting_revisions
    QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT posting_id, latest.revision_id, make_timestamp(epoch_us(revised_at)) AS revised_at,
    avg_salary IS NULL AS removed, upsert_cleaned_postings.* EXCLUDE (posting_id, revision_id)
FROM upsert_cleaned_postings FULL JOIN latest USING (posting_id)
