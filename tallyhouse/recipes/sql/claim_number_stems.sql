SELECT claim_id, regexp_extract(claim_number, '^[^-]*') AS stem FROM claim
