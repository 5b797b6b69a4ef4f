SELECT * REPLACE (if(patient_id IS NULL, middle_name, coalesce(middle_name, '')) AS middle_name)
FROM claimant
