SELECT field_name, count(*) AS entries, count(new_value) AS with_value FROM claim_log GROUP BY ALL
