SELECT student_id, min(student_id) OVER form AS original_student_id, school_year, submitted_at,
       count(*) OVER form AS times_sent
FROM school_results
WHERE submitted_at IS NOT NULL
WINDOW form AS (
    PARTITION BY school_year, submitted_at, entering_grade_level, overall_score,
                 school_preferences, school_assigned
)
QUALIFY student_id > original_student_id
