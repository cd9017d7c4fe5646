-- uses: clean_postings
WITH terms AS (
    SELECT skill, lower(regexp_replace(term, '^[\s\x0b\x85\pZ]+|[\s\x0b\x85\pZ]+$', '', 'g')) AS spelling FROM skill_terms
)
SELECT DISTINCT posting_id, avg_salary, skill
FROM clean_postings JOIN terms ON contains(lower(title || ' ' || raw_text), spelling)
WHERE skill IS NOT NULL AND spelling <> ''
