-- uses: posting_skill_pairs
WITH cells AS (
    SELECT skill, count(*) FILTER (has_skill) AS n,
        avg(avg_salary) FILTER (has_skill) - avg(avg_salary) FILTER (NOT has_skill) AS gap
    FROM posting_skill_pairs
    GROUP BY skill, city_clean, degree_value, exp_years
    HAVING gap IS NOT NULL
)
SELECT skill, count(*) AS n_cells, sum(n)::BIGINT AS n_with, sum(gap * n) / sum(n) AS premium
FROM cells
GROUP BY skill
