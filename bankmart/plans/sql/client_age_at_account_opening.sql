-- requires: dim_account, dim_disposition, dim_client
SELECT d.account_id, d.client_id,
    CAST(year(a.date_created) - year(c.date_of_birth)
        - CASE WHEN month(a.date_created) < month(c.date_of_birth)
                 OR (month(a.date_created) = month(c.date_of_birth) AND day(a.date_created) < day(c.date_of_birth))
               THEN 1 ELSE 0 END AS INTEGER) AS age_years
FROM dim_disposition d
JOIN dim_account a ON d.account_id = a.account_id
JOIN dim_client c ON d.client_id = c.client_id
WHERE d.type = 'OWNER'
