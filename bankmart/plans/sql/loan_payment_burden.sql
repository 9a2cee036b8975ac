-- requires: stg_loans, stg_transactions
WITH per_account AS (
    SELECT account_id,
        count(DISTINCT date_trunc('month', transaction_date)) AS active_months,
        sum(CASE WHEN transaction_type = 'credit' THEN transaction_amount END) AS credits
    FROM stg_transactions WHERE transaction_date IS NOT NULL GROUP BY account_id
)
SELECT l.loan_id, l.account_id,
    coalesce(p.active_months, 0) AS active_months,
    CASE WHEN coalesce(p.active_months, 0) > 0 AND p.credits IS NOT NULL
         THEN CAST(p.credits AS DOUBLE) / p.active_months END AS avg_monthly_credit,
    CAST(l.monthly_payments_amount AS DOUBLE) /
      (CASE WHEN coalesce(p.active_months, 0) > 0 AND p.credits IS NOT NULL
            THEN CAST(p.credits AS DOUBLE) / p.active_months END) AS burden
FROM stg_loans l LEFT JOIN per_account p ON l.account_id = p.account_id
WHERE l.loan_status_update IN ('running contract, OK so far', 'running contract, client in debt')
