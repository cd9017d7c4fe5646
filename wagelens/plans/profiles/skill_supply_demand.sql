-- uses: clean_postings
WITH sides AS (
    SELECT city_clean AS city, unnest(mentioned) AS skill, true AS asks
    FROM clean_postings JOIN mentioned_skills USING (posting_id)
    UNION ALL
    SELECT city, unnest(list_filter(skill_list, lambda skill: list_contains(skills, skill))), false
    FROM candidate_profiles, skill_names
    WHERE city IS NOT NULL
)
SELECT city, skill, count(*) FILTER (asks) AS n_postings, count(*) FILTER (NOT asks) AS n_profiles,
    n_profiles / nullif(n_postings, 0) AS profiles_per_posting
FROM sides
GROUP BY city, skill
