WITH cells AS (
    SELECT 'claim_codes' AS table_name, * FROM (
        SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} AS "\0" FROM claim_codes
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'staff', * FROM (
        SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} AS "\0" FROM staff
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'claim', * FROM (
        SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} AS "\0" FROM claim
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'claimant', * FROM (
        SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} AS "\0" FROM claimant
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'reserve', * FROM (
        SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} AS "\0" FROM reserve
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'claim_log', * FROM (
        SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} AS "\0" FROM claim_log
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'reserving_tool', * FROM (
        SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} AS "\0" FROM reserving_tool
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
),
counts AS (
    SELECT table_name, column_name,
           if(cell.kind = 'VARCHAR', 0, try_cast(cell.text AS DECIMAL(23, 4))) AS number,
           if(
               cell.kind = 'TIMESTAMP',
               strftime(try_cast(cell.text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f'),
               cell.text
           ) AS value,
           count(*) AS n
    FROM cells
    GROUP BY ALL
)
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       first(value ORDER BY number, value) FILTER (value IS NOT NULL) AS min_value,
       last(value ORDER BY number, value) FILTER (value IS NOT NULL) AS max_value,
       first(value ORDER BY n DESC, number, value) FILTER (value IS NOT NULL) AS top_value,
       max(n) FILTER (value IS NOT NULL) AS top_count,
       (max(length(value)) FILTER (data_type = 'VARCHAR'))::INTEGER AS max_length
FROM information_schema.columns
LEFT JOIN counts USING (table_name, column_name)
WHERE table_name IN (
    'claim_codes', 'staff', 'claim', 'claimant', 'reserve', 'claim_log', 'reserving_tool'
)
GROUP BY table_name, column_name
