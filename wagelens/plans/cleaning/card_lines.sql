SELECT posting_id, line_no, regexp_replace(line, '^[\s\x0b\x85\pZ]+|[\s\x0b\x85\pZ]+$', '', 'g') AS line
FROM (
    SELECT posting_id, unnest(string_split(raw_text, chr(10))) AS line,
        generate_subscripts(string_split(raw_text, chr(10)), 1) AS line_no
    FROM raw_postings
)
