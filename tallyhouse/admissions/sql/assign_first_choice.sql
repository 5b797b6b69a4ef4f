SELECT * REPLACE (
    replace(school_preferences, '/', ',') AS school_preferences,
    CASE
        WHEN overall_score = 99 AND coalesce(lower(trim(school_assigned, ' ')), 'none') = 'none'
            THEN regexp_extract(school_preferences, '^[^,/]*')
        ELSE school_assigned
    END AS school_assigned
)
FROM school_results
