-- Per account, day and owner district: count, balance after the highest id, gross and net flow.
-- requires: fact_transaction
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY account_id, transaction_date, district_id ORDER BY transaction_id DESC) AS rn
    FROM fact_transaction
), last_posting AS (
    SELECT account_id, transaction_date, district_id, account_balance_after_transaction AS closing_balance
    FROM ranked WHERE rn = 1
), totals AS (
    SELECT account_id, transaction_date, district_id,
        count(transaction_id) AS number_of_transactions,
        CAST(sum(transaction_amount) AS DECIMAL(38,2)) AS absolute_transaction_value,
        CAST(sum(CASE WHEN transaction_type = 'withdrawal' THEN -transaction_amount ELSE transaction_amount END)
             AS DECIMAL(38,2)) AS net_transaction_value
    FROM fact_transaction
    GROUP BY account_id, transaction_date, district_id
)
SELECT t.account_id, t.transaction_date AS accounting_date, t.district_id, t.number_of_transactions,
       l.closing_balance, t.absolute_transaction_value, t.net_transaction_value
FROM totals t
JOIN last_posting l
  ON t.account_id = l.account_id
 AND t.transaction_date IS NOT DISTINCT FROM l.transaction_date
 AND t.district_id IS NOT DISTINCT FROM l.district_id
