SELECT * REPLACE (
    coalesce(school_assigned, if(overall_score >= 99, school_preferences, NULL)) AS school_assigned
)
FROM school_results
