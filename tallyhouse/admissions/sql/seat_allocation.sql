WITH RECURSIVE applicants AS MATERIALIZED (
    SELECT student_id, school_year, lower(trim(school_assigned, ' ')) AS assigned,
           [lower(trim(wish, ' ')) FOR wish IN regexp_split_to_array(school_preferences, '[,/]')
            IF trim(wish, ' ') <> ''] AS wishes,
           row_number() OVER (
               PARTITION BY school_year
               ORDER BY overall_score DESC NULLS LAST, submitted_at, student_id
           ) AS turn
    FROM school_results
    WHERE submitted_at IS NOT NULL
),
seats AS (
    SELECT school_year, assigned, count(*) AS seats
    FROM applicants
    WHERE assigned <> 'none'
    GROUP BY ALL
),
turns AS (
    SELECT school_year, 0::BIGINT AS turn, NULL::VARCHAR AS school,
           list(assigned ORDER BY assigned) AS names, list(seats ORDER BY assigned) AS free
    FROM seats
    GROUP BY school_year
    UNION ALL
    SELECT school_year, turn, chosen, names,
           [free[i] - (names[i] IS NOT DISTINCT FROM chosen)::BIGINT
            FOR i IN generate_series(1, len(names))]
    FROM (
        SELECT a.school_year, a.turn, names, free,
               [wish FOR wish IN wishes IF free[list_position(names, wish)] > 0][1] AS chosen
        FROM turns t
        JOIN applicants a ON a.school_year = t.school_year AND a.turn = t.turn + 1
    )
)
SELECT student_id, school_year, school, list_position(wishes, school)::INTEGER AS wish_rank
FROM applicants
LEFT JOIN turns USING (school_year, turn)
