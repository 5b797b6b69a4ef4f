SELECT * REPLACE (coalesce(entering_grade_level, 1) AS entering_grade_level) FROM school_results
