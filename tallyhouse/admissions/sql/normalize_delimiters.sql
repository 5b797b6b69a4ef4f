SELECT * REPLACE (replace(school_preferences, '/', ',') AS school_preferences) FROM school_results
