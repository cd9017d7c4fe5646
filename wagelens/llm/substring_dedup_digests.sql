WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS word_no, len(words) AS n_words FROM split
), windows AS (
    SELECT doc_id, word_no, md5_number(string_agg(word, ' ') OVER ahead) AS digest
    FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY word_no + 49 <= n_words
), copied AS (
    SELECT doc_id, word_no, true AS is_copy FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY digest)
), judged AS (
    SELECT doc_id, word_no, word,
           count(is_copy) OVER (PARTITION BY doc_id ORDER BY word_no ROWS 49 PRECEDING) > 0 AS removed
    FROM numbered LEFT JOIN copied USING (doc_id, word_no)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY word_no) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
