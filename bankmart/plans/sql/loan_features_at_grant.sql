-- Per loan, the account's postings as loaded before the grant, and the loan's outcome.
-- requires: stg_loans, dim_account
WITH seen AS (
    SELECT l.loan_id, l.account_id AS loan_account, l.date_granted, t.*,
        row_number() OVER (PARTITION BY l.loan_id, t.trans_id ORDER BY t.loaded_at DESC, t.line_no DESC) AS rn
    FROM stg_loans l JOIN bank_transactions t ON t.loaded_at < l.date_granted
    WHERE t.trans_id IN (SELECT trans_id FROM bank_transactions WHERE account_id = l.account_id)
), known AS (
    SELECT *, CASE WHEN regexp_full_match(substr(date, 1, 6), '[0-9]{6}')
        THEN CAST(try_strptime('19' || substr(date, 1, 6), '%Y%m%d') AS DATE) END AS day
    FROM seen WHERE rn = 1 AND account_id = loan_account
), sums AS (
    SELECT loan_id, count(*) AS n, arg_max_null(balance, trans_id) AS last_balance, min(balance) AS lowest_balance,
        sum(amount) FILTER (WHERE type = 'PRIJEM' AND date_granted - day BETWEEN 1 AND 180) AS credits,
        sum(amount) FILTER (WHERE type = 'VYDAJ' AND date_granted - day BETWEEN 1 AND 180) AS withdrawals
    FROM known GROUP BY loan_id
)
SELECT l.loan_id, l.account_id, l.date_granted, (l.date_granted - a.date_created)::INT AS account_age_days,
    coalesce(n, 0) AS known_postings, last_balance, lowest_balance, coalesce(credits, 0) AS credits,
    coalesce(withdrawals, 0) AS withdrawals,
    l.loan_status_update IN ('contract finished, loan not payed', 'running contract, client in debt') AS went_bad
FROM stg_loans l LEFT JOIN dim_account a USING (account_id) LEFT JOIN sums USING (loan_id)
WHERE l.date_granted IS NOT NULL
