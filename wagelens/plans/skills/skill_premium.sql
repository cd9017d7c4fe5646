-- uses: posting_skill_pairs
SELECT skill, count(*) FILTER (has_skill) AS n_with, count(*) FILTER (NOT has_skill) AS n_without,
    avg(avg_salary) FILTER (has_skill) - avg(avg_salary) FILTER (NOT has_skill) AS premium,
    row_number() OVER (ORDER BY premium DESC, skill)::INT AS rank_no
FROM posting_skill_pairs
GROUP BY skill
HAVING premium IS NOT NULL
