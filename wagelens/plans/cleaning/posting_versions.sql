SELECT row_number() OVER (ORDER BY posting_id, revision_id) AS posting_id, posting_id AS version_of, revision_id,
    valid_from, lead(valid_from) OVER (PARTITION BY posting_id ORDER BY valid_from NULLS FIRST, revision_id) AS valid_to,
    withdrawn, title, salary, city, raw_text
FROM (
    SELECT DISTINCT *, make_timestamp(epoch_us(revised_at)) AS valid_from FROM posting_revisions
    UNION ALL BY NAME
    SELECT *, false AS withdrawn FROM raw_postings
)
