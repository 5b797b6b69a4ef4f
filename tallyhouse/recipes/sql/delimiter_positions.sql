SELECT student_id, instr(school_preferences, ',')::INTEGER AS first_comma,
       instr(school_preferences, '/')::INTEGER AS first_slash
FROM school_results
