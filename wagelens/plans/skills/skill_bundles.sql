-- uses: dictionary_mentions
WITH RECURSIVE subsets AS (
    SELECT posting_id, avg_salary, [skill] AS members FROM dictionary_mentions
    UNION ALL
    SELECT posting_id, subsets.avg_salary, list_append(members, skill)
    FROM subsets JOIN dictionary_mentions USING (posting_id)
    WHERE skill > members[-1] AND len(members) < 4
)
SELECT array_to_string(members, ',') AS bundle, len(members)::INT AS n_skills, count(*) AS n_postings,
    avg(avg_salary) AS mean_pay
FROM subsets
WHERE len(members) > 1
GROUP BY members
HAVING n_postings >= 2 AND n_postings * 1000 >= (SELECT count(*) FROM clean_postings)
