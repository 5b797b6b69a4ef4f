SELECT claimant_id, trim(last_name, ' ') AS last_name, trim(first_name, ' ') AS first_name,
       trim(middle_name, ' ') AS middle_name
FROM claimant
