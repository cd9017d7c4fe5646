-- uses: select_cards, repair_salary_text
SELECT element_id, run_id, page_id, string_split(text, chr(10))[1] AS title, salary,
    coalesce(list_filter(string_split(text, chr(10)), lambda line: length(line) < 10
        AND regexp_matches(line, '北京|上海|广州|深圳|杭州|成都|武汉|南京|西安|苏州|长沙|重庆'))[1], '未知') AS city,
    text AS raw_text
FROM select_cards JOIN repair_salary_text USING (element_id)
WHERE text IS NOT NULL AND salary IS NOT NULL
