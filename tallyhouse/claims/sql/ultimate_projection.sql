WITH changes AS (
    SELECT if(t.parent_id BETWEEN 1 AND 5, t.parent_id, t.code_id)::INTEGER AS bucket,
           year(opened_on)::INTEGER AS opened_year, year(entered_on) AS entered_year,
           coalesce(sum(reserve_amount), 0) AS amount
    FROM reserve r
    JOIN claim_codes t ON t.kind = 'reserve_type' AND t.code_id = r.reserve_type_id
    JOIN claimant USING (claimant_id)
    JOIN claim USING (claim_id)
    WHERE (t.parent_id BETWEEN 1 AND 5 OR t.code_id BETWEEN 1 AND 5)
      AND year(entered_on) <= 2019 AND year(opened_on) <= 2019
    GROUP BY ALL
),
factors AS (
    SELECT bucket, age, coalesce(
               sum(if(entered_year <= opened_year + age + 1, amount, 0))::DOUBLE
               / nullif(sum(if(entered_year <= opened_year + age, amount, 0)), 0)::DOUBLE, 1
           ) AS factor
    FROM (SELECT *, unnest(range(2019 - opened_year)) AS age FROM changes)
    GROUP BY bucket, age
),
years AS (
    SELECT bucket, opened_year, sum(amount)::DECIMAL(29, 4) AS booked_amount, coalesce((
               SELECT product(factor) FROM factors f
               WHERE f.bucket = c.bucket AND age >= 2019 - c.opened_year
           ), 1) AS development_factor
    FROM changes c
    GROUP BY bucket, opened_year
)
SELECT *, booked_amount::DOUBLE * development_factor AS ultimate_amount,
       ultimate_amount - booked_amount::DOUBLE AS unbooked_amount
FROM years
