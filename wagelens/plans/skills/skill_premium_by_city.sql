-- uses: posting_skill_pairs
SELECT city_clean, skill, count(*) FILTER (has_skill) AS n_with, count(*) FILTER (NOT has_skill) AS n_without,
    avg(avg_salary) FILTER (has_skill) - avg(avg_salary) FILTER (NOT has_skill) AS premium
FROM posting_skill_pairs
GROUP BY city_clean, skill
HAVING premium IS NOT NULL
