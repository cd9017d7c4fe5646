-- uses: mentioned_skills
SELECT posting_id,
    list_contains(mentioned, 'Python')::INT AS has_python,
    list_contains(mentioned, 'SQL')::INT AS has_sql,
    list_contains(mentioned, 'Excel')::INT AS has_excel,
    list_contains(mentioned, 'Tableau')::INT AS has_tableau,
    list_contains(mentioned, 'PowerBI')::INT AS has_powerbi,
    list_contains(mentioned, 'Spark')::INT AS has_spark,
    list_contains(mentioned, 'Hadoop')::INT AS has_hadoop,
    list_contains(mentioned, 'Machine Learning')::INT AS has_machine_learning,
    list_contains(mentioned, 'Java')::INT AS has_java,
    if(len(mentioned) = 0, '无', array_to_string(mentioned, ',')) AS skill_tags
FROM mentioned_skills
