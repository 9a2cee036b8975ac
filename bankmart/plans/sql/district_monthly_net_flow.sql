-- requires: fact_daily_account_closing_balance
SELECT district_id, CAST(date_trunc('month', accounting_date) AS DATE) AS month,
    count(DISTINCT account_id) AS active_accounts,
    CAST(sum(number_of_transactions) AS BIGINT) AS postings,
    CAST(sum(net_transaction_value) AS DECIMAL(38,2)) AS net_flow
FROM fact_daily_account_closing_balance
WHERE accounting_date IS NOT NULL
GROUP BY 1, 2
