-- Per standing order: withdrawals to its partner bank and account for exactly its amount.
-- requires: permanent_orders, stg_transactions
WITH matched AS (
    SELECT o.order_id, t.transaction_date
    FROM permanent_orders o
    JOIN stg_transactions t
      ON t.account_id = o.account_id AND t.bank_code = o.bank_to
     AND t.partner_account_id = o.account_to AND t.transaction_amount = o.amount
    WHERE t.transaction_type = 'withdrawal' AND t.partner_account_id <> ''
)
SELECT o.order_id, o.account_id, o.amount,
    (SELECT count(*) FROM matched m WHERE m.order_id = o.order_id) AS executions,
    (SELECT count(DISTINCT date_trunc('month', m.transaction_date)) FROM matched m WHERE m.order_id = o.order_id) AS months_executed,
    (SELECT min(m.transaction_date) FROM matched m WHERE m.order_id = o.order_id) AS first_execution,
    (SELECT max(m.transaction_date) FROM matched m WHERE m.order_id = o.order_id) AS last_execution
FROM permanent_orders o
