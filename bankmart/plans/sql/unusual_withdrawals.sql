-- Withdrawals of over 20 times the median of the account's withdrawals in the twelve months before.
-- requires: stg_transactions
WITH drawn AS (
    SELECT *, date_trunc('month', transaction_date)::DATE AS month
    FROM stg_transactions
    WHERE transaction_type = 'withdrawal' AND transaction_date IS NOT NULL AND transaction_amount IS NOT NULL
), ranked AS (
    SELECT m.account_id, m.month, e.transaction_amount AS amount,
        row_number() OVER (PARTITION BY m.account_id, m.month ORDER BY e.transaction_amount) AS place,
        count(*) OVER (PARTITION BY m.account_id, m.month) AS n
    FROM (SELECT DISTINCT account_id, month FROM drawn) m
    JOIN drawn e ON e.account_id = m.account_id AND e.month < m.month AND e.month >= m.month - INTERVAL 12 MONTH
)
SELECT d.transaction_id, d.account_id, d.transaction_date, d.transaction_amount, r.n AS earlier_withdrawals, r.amount AS usual_amount
FROM drawn d JOIN ranked r USING (account_id, month)
WHERE r.place = (r.n + 1) // 2 AND r.n >= 10 AND d.transaction_amount > 20 * r.amount
