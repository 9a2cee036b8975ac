-- requires: dim_credit_card, dim_disposition, stg_transactions
WITH carried AS (
    SELECT DISTINCT d.account_id, k.credit_card_type
    FROM dim_credit_card k JOIN dim_disposition d ON k.disposition_id = d.disposition_id
)
SELECT c.credit_card_type, CAST(date_trunc('month', t.transaction_date) AS DATE) AS month,
    count(*) AS withdrawals, CAST(sum(t.transaction_amount) AS DECIMAL(38,2)) AS amount,
    count(DISTINCT t.account_id) AS accounts
FROM stg_transactions t JOIN carried c ON t.account_id = c.account_id
WHERE t.transaction_operation = 'credit card withdrawal' AND t.transaction_date IS NOT NULL
GROUP BY 1, 2
