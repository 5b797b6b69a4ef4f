SELECT student_id, overall_score FROM school_results WHERE school_assigned IS NULL
