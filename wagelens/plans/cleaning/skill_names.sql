SELECT ['Python', 'SQL', 'Excel', 'Tableau', 'PowerBI', 'Spark', 'Hadoop', 'Machine Learning', 'Java'] AS skill_list
