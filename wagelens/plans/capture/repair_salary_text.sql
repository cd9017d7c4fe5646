-- uses: repaired_salaries
SELECT DISTINCT element_id, repaired AS salary
FROM captured_elements LEFT JOIN repaired_salaries ON ocr_salary = original
