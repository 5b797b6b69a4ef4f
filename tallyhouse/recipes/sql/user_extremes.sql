SELECT entered_by, min(reserve_amount) AS lowest_amount, max(reserve_amount) AS highest_amount,
       min(entered_on) AS first_entered_on, max(entered_on) AS last_entered_on
FROM reserve
GROUP BY ALL
