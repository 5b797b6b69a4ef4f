SELECT school_year, entering_grade_level, avg(overall_score) AS mean_score
FROM school_results
GROUP BY ALL
