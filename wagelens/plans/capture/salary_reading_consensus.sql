-- uses: cards_to_postings
SELECT raw_text, count(*) AS n_readings, count(DISTINCT salary) AS n_variants,
    first(salary ORDER BY element_id) AS first_salary,
    first(salary ORDER BY votes DESC, element_id) AS majority_salary,
    max(votes) AS n_majority
FROM (SELECT *, count(*) OVER (PARTITION BY raw_text, salary) AS votes FROM cards_to_postings)
GROUP BY raw_text
HAVING n_variants > 1
