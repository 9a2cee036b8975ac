-- Per loan and month after its grant (up to its duration): due, loan payments withdrawn, running arrears.
-- requires: stg_loans, stg_transactions
WITH payments AS (
    SELECT account_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, sum(transaction_amount) AS paid
    FROM stg_transactions
    WHERE transaction_characterisation = 'loan payment' AND transaction_type = 'withdrawal'
      AND transaction_date IS NOT NULL
    GROUP BY 1, 2
), schedule AS (
    SELECT l.loan_id, l.account_id, l.monthly_payments_amount AS due,
        CAST(date_trunc('month', l.date_granted) + to_months(CAST(k AS INTEGER)) AS DATE) AS month
    FROM stg_loans l, range(1, l.loan_duration_months + 1) AS r(k)
    WHERE l.date_granted IS NOT NULL AND l.loan_duration_months > 0
), joined AS (
    SELECT s.*, CAST(coalesce(p.paid, 0) AS DECIMAL(38,2)) AS paid
    FROM schedule s LEFT JOIN payments p ON s.account_id = p.account_id AND s.month = p.month
)
SELECT loan_id, account_id, month, CAST(due AS DECIMAL(18,2)) AS due, paid,
    CAST(sum(coalesce(due, 0) - paid) OVER (PARTITION BY loan_id ORDER BY month
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS arrears
FROM joined
