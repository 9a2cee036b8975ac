-- Maximal runs of overdrawn postings per account in id order; a null balance ends a run.
-- requires: stg_transactions
WITH flagged AS (
    SELECT account_id, transaction_id, transaction_date, account_balance_after_transaction AS bal,
        coalesce(account_balance_after_transaction < 0, false) AS neg
    FROM stg_transactions
), runs AS (
    SELECT *, sum(CASE WHEN neg THEN 0 ELSE 1 END) OVER (PARTITION BY account_id ORDER BY transaction_id) AS grp
    FROM flagged
)
SELECT account_id, min(transaction_id) AS first_transaction_id, max(transaction_id) AS last_transaction_id,
    count(*) AS postings, min(bal) AS lowest_balance,
    arg_min_null(transaction_date, transaction_id) AS start_date,
    arg_max_null(transaction_date, transaction_id) AS end_date
FROM runs WHERE neg
GROUP BY account_id, grp
