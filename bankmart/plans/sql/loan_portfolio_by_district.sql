-- requires: stg_loans, dim_disposition, dim_client
SELECT c.district_id, l.loan_status_update,
    count(*) AS loans,
    CAST(sum(l.amount_granted) AS DECIMAL(38,2)) AS amount_granted,
    CAST(sum(l.monthly_payments_amount) AS DECIMAL(38,2)) AS monthly_payments
FROM stg_loans l
LEFT JOIN (SELECT account_id, client_id FROM dim_disposition WHERE type = 'OWNER') o ON l.account_id = o.account_id
LEFT JOIN dim_client c ON o.client_id = c.client_id
GROUP BY 1, 2
