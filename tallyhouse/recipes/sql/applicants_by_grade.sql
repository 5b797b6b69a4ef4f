SELECT grade_name, count(*) AS applicants
FROM school_results
JOIN (
    VALUES (0, 'Kindergarten'), (1, 'First'), (2, 'Second'), (3, 'Third'), (NULL, 'Not given')
) grades (grade, grade_name) ON grade IS NOT DISTINCT FROM entering_grade_level
GROUP BY ALL
