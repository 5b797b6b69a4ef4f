SELECT student_id, replace(r.school_preferences, '/', ',') AS school_preferences,
       instr(replace(r.school_preferences, '/', ','), ',')::INTEGER AS comma_index,
       regexp_extract(r.school_preferences, '^[^,/]*') AS preferred_school
FROM school_results r
