-- Every day of each account's span; balance of the highest-id posting dated on or before it with a balance.
-- requires: stg_transactions
WITH dated AS (
    SELECT * FROM stg_transactions WHERE transaction_date IS NOT NULL
), spans AS (
    SELECT account_id, min(transaction_date) AS f, max(transaction_date) AS l FROM dated GROUP BY account_id
), cal AS (
    SELECT s.account_id, CAST(g.day AS DATE) AS day
    FROM spans s, LATERAL (SELECT unnest(generate_series(s.f, s.l, INTERVAL 1 DAY)) AS day) g
)
SELECT c.account_id, c.day,
    (SELECT arg_max(t.account_balance_after_transaction, t.transaction_id) FROM dated t
      WHERE t.account_id = c.account_id AND t.transaction_date <= c.day
        AND t.account_balance_after_transaction IS NOT NULL) AS closing_balance,
    EXISTS (SELECT 1 FROM dated t WHERE t.account_id = c.account_id AND t.transaction_date = c.day) AS posted
FROM cal c
