SELECT nullif(title, '') AS title, nullif(salary, '') AS salary, nullif(city, '') AS city, nullif(raw_text, '') AS raw_text
FROM raw_postings
