"""Random forest model that estimates monthly pay from experience, skills, city and degree."""
