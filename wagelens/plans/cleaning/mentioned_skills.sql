-- uses: skill_names
SELECT posting_id,
    list_filter(skill_list, lambda skill: contains(lower(title || ' ' || raw_text), lower(skill))) AS mentioned
FROM raw_postings, skill_names
