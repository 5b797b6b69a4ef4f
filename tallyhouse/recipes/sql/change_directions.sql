SELECT reserve_id,
       CASE sign(reserve_amount) WHEN 1 THEN 'increase' WHEN -1 THEN 'release' ELSE 'no effect' END
           AS direction
FROM reserve
