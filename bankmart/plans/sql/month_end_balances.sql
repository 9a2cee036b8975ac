-- requires: stg_transactions
SELECT account_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
    count(*) AS postings,
    arg_max_null(account_balance_after_transaction, transaction_id) AS closing_balance
FROM stg_transactions
GROUP BY 1, 2
