WITH forms AS (
    SELECT student_id, school_year, lower(trim(school_assigned, ' ')) AS assigned,
           [lower(trim(piece, ' ')) FOR piece IN regexp_split_to_array(school_preferences, '[,/]')
            IF trim(piece, ' ') <> ''] AS wishes
    FROM school_results
    WHERE submitted_at IS NOT NULL
)
SELECT school_year, school, count(DISTINCT student_id) AS applicants,
       count(DISTINCT student_id) FILTER (school = wishes[1]) AS first_choices,
       count(DISTINCT student_id) FILTER (school = assigned) AS placed
FROM (SELECT *, unnest(wishes) AS school FROM forms)
GROUP BY ALL
