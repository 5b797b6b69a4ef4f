WITH bucketed AS (
    SELECT r.*, if(t.parent_id BETWEEN 1 AND 5, t.parent_id, t.code_id)::INTEGER AS bucket
    FROM reserve r
    JOIN claim_codes t ON t.kind = 'reserve_type' AND t.code_id = r.reserve_type_id
    WHERE t.parent_id BETWEEN 1 AND 5 OR t.code_id BETWEEN 1 AND 5
),
lines AS (
    SELECT c.claim_number, o.description AS office_desc,
           e.user_name AS examiner_code, s.user_name AS supervisor_code,
           m.user_name AS manager_code,
           e.title AS examiner_title, s.title AS supervisor_title, m.title AS manager_title,
           e.last_first_name AS examiner_name, s.last_first_name AS supervisor_name,
           m.last_first_name AS manager_name,
           st.description AS claim_status_desc,
           p.last_name || ', ' || trim(p.first_name || ' ' || p.middle_name, ' ') AS claimant_name,
           p.reopened_date, ty.description AS claimant_type_desc, o.state, e.reserve_limit,
           (sum(reserve_amount) FILTER (bucket = 1))::DECIMAL(29, 4) AS medical,
           (sum(reserve_amount) FILTER (bucket = 2))::DECIMAL(29, 4) AS td,
           (sum(reserve_amount) FILTER (bucket = 3))::DECIMAL(29, 4) AS pd,
           (sum(reserve_amount) FILTER (bucket = 4))::DECIMAL(29, 4) AS rehab,
           (sum(reserve_amount) FILTER (bucket = 5))::DECIMAL(29, 4) AS expense
    FROM bucketed
    JOIN claimant p USING (claimant_id)
    JOIN claim c USING (claim_id)
    JOIN staff e ON e.user_name = c.examiner_code
    JOIN staff s ON s.user_name = e.supervisor
    JOIN staff m ON m.user_name = s.supervisor
    JOIN claim_codes o ON o.kind = 'office' AND o.code_id = e.office_id
    JOIN claim_codes ty ON ty.kind = 'claimant_type' AND ty.code_id = p.claimant_type_id
    JOIN claim_codes st ON st.kind = 'claim_status' AND st.code_id = p.claim_status_id
    WHERE p.claim_status_id = 1 OR (p.claim_status_id = 2 AND p.reopened_reason_id <> 3)
    GROUP BY ALL
)
SELECT lines.*
FROM lines
JOIN (SELECT claim_number FROM claim JOIN claimant USING (claim_id)) USING (claim_number)
WHERE lower(rtrim(office_desc, ' ')) IN ('sacramento', 'san diego', 'san francisco')
  AND CASE
      WHEN lower(rtrim(claimant_type_desc, ' ')) IN ('first aid', 'medical only') THEN true
      WHEN lower(rtrim(office_desc, ' ')) = 'san diego'
          THEN list_sum([medical, td, pd, rehab, expense, 0]) >= reserve_limit
      ELSE medical > 800 OR expense > 100 OR list_sum([td, pd, rehab]) > 0
  END
