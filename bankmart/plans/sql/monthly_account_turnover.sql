-- Monthly statement totals per account; undated postings form a null-month row.
-- requires: stg_transactions
SELECT account_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
    count(*) AS postings,
    CAST(coalesce(sum(CASE WHEN transaction_type = 'credit' THEN transaction_amount END), 0) AS DECIMAL(38,2)) AS credits,
    CAST(coalesce(sum(CASE WHEN transaction_type = 'withdrawal' THEN transaction_amount END), 0) AS DECIMAL(38,2)) AS withdrawals,
    CAST(coalesce(sum(CASE WHEN transaction_type = 'unknown' THEN transaction_amount END), 0) AS DECIMAL(38,2)) AS other_amount
FROM stg_transactions
GROUP BY 1, 2
