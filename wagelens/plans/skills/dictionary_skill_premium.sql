-- uses: dictionary_mentions
SELECT skill, count(*) AS n_with, n_all - n_with AS n_without,
    avg(avg_salary) - (pay_all - sum(avg_salary)) / n_without AS premium
FROM dictionary_mentions, (SELECT count(*) AS n_all, sum(avg_salary) AS pay_all FROM clean_postings)
GROUP BY skill, n_all, pay_all
HAVING n_without > 0
