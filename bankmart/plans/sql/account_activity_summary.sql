-- requires: dim_account, stg_transactions
WITH days AS (
    SELECT DISTINCT account_id, transaction_date AS d FROM stg_transactions WHERE transaction_date IS NOT NULL
), gaps AS (
    SELECT account_id, d, d - lag(d) OVER (PARTITION BY account_id ORDER BY d) AS gap FROM days
), spans AS (
    SELECT account_id, min(d) AS first_posting, max(d) AS last_posting, count(*) AS active_days,
        CAST(max(gap) AS INTEGER) AS longest_gap_days
    FROM gaps GROUP BY account_id
), counts AS (
    SELECT account_id, count(*) AS postings FROM stg_transactions GROUP BY account_id
)
SELECT a.account_id, coalesce(c.postings, 0) AS postings, s.first_posting, s.last_posting,
    coalesce(s.active_days, 0) AS active_days, s.longest_gap_days
FROM dim_account a
LEFT JOIN counts c ON a.account_id = c.account_id
LEFT JOIN spans s ON a.account_id = s.account_id
