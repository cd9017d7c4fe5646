WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, word_no, if(word_no + 7 <= n_words, string_agg(word, ' ') OVER ahead, NULL) AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS word_no, len(words) AS n_words FROM split)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), repeats AS (
    SELECT doc_id, count(DISTINCT word_no + shift) AS n_repeated
    FROM (FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1), range(8) AS shifts(shift)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, line, regexp_matches(line, '[^\x20\x09-\x0D]') AS has_word,
           len(regexp_extract_all(line, '[|•·›→]| [>/] ')) + 1 AS n_items,
           len(regexp_extract_all(line, '[#*$%&<>!?=~^_{}\\]')) AS n_loud,
           CASE
               WHEN NOT has_word THEN NULL
               WHEN n_items >= 3 AND length(line) <= 30 * n_items THEN 'navigation'
               WHEN length(line) <= 160 AND regexp_matches(lower(line), concat_ws('|',
                   'all rights reserved', 'alle rechte vorbehalten', 'tous droits réservés',
                   'todos los derechos reservados', '版权所有', 'licensed under', 'released under the', 'terms of use',
                   'terms of service', 'privacy policy', 'cookie policy', 'uses cookies', 'use cookies',
                   'enable javascript', 'lorem ipsum', 'click here', 'skip to content', 'subscribe to our newsletter',
                   'add to cart')) THEN 'boilerplate'
               WHEN NOT regexp_matches(line, '[.!?…؟।]["''”’»)\]]*([\x20\x09-\x0D]|$)|[。！？]')
                   OR (n_loud >= 3 AND n_loud > 0.15::DOUBLE * length(line)) THEN 'punctuation'
           END AS failed
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM split)
), line_totals AS (
    SELECT doc_id, count(line) FILTER (has_word) - count(DISTINCT line) FILTER (has_word) AS n_dup_lines,
           count(*) FILTER (failed = 'navigation') AS n_navigation_lines,
           count(*) FILTER (failed = 'boilerplate') AS n_boilerplate_lines,
           count(*) FILTER (failed = 'punctuation') AS n_punctuation_lines,
           sum(if(failed IS NULL, 0, length(line))) / greatest(sum(length(line)), 1) AS lost_share
    FROM lines
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
       coalesce(n_repeated, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND lost_share <= 0.5 AS kept,
       n_navigation_lines, n_boilerplate_lines, n_punctuation_lines, lost_share
FROM split JOIN line_totals USING (doc_id) LEFT JOIN repeats USING (doc_id)
