-- requires: stg_transactions
SELECT bank_code, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
    count(*) FILTER (WHERE transaction_type = 'credit') AS incoming,
    CAST(coalesce(sum(transaction_amount) FILTER (WHERE transaction_type = 'credit'), 0) AS DECIMAL(38,2)) AS incoming_amount,
    count(*) FILTER (WHERE transaction_type = 'withdrawal') AS outgoing,
    CAST(coalesce(sum(transaction_amount) FILTER (WHERE transaction_type = 'withdrawal'), 0) AS DECIMAL(38,2)) AS outgoing_amount,
    count(DISTINCT partner_account_id) FILTER (WHERE partner_account_id <> '') AS partner_accounts
FROM stg_transactions
WHERE bank_code IS NOT NULL AND bank_code <> '' AND transaction_date IS NOT NULL
GROUP BY 1, 2
