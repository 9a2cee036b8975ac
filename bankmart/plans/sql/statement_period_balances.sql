-- Account statements: a calendar of periods per account, each with the last known balance up to its end.
-- requires: dim_account, stg_transactions
WITH t AS (
    SELECT s.account_id, a.statement_issue_frequency AS f, transaction_date AS d, transaction_id AS id,
        account_balance_after_transaction AS b,
        CASE a.statement_issue_frequency WHEN 'monthly issuance' THEN date_trunc('month', transaction_date)::DATE
            WHEN 'weekly issuance' THEN date_trunc('week', transaction_date)::DATE ELSE transaction_date END AS p
    FROM stg_transactions s JOIN dim_account a USING (account_id)
    WHERE transaction_date IS NOT NULL AND a.statement_issue_frequency <> 'unknown'
), spans AS (
    SELECT account_id, f, min(p) AS lo, max(p) AS hi FROM t WHERE f <> 'issuance after transaction' GROUP BY ALL
), periods AS (
    SELECT account_id, f, unnest(generate_series(lo, hi, CASE WHEN f = 'monthly issuance' THEN INTERVAL 1 MONTH
        ELSE INTERVAL 7 DAY END))::DATE AS p, NULL::BIGINT AS id FROM spans
    UNION ALL
    SELECT account_id, f, p, id FROM t WHERE f = 'issuance after transaction'
), counted AS (
    SELECT q.account_id, q.f, q.p, q.id, count(t.id) AS n, arg_max(t.b, (t.d, t.id)) FILTER (WHERE t.b IS NOT NULL) AS b
    FROM periods q LEFT JOIN t ON t.account_id = q.account_id AND t.p = q.p AND (q.id IS NULL OR q.id = t.id)
    GROUP BY ALL
), carried AS (
    SELECT *, row_number() OVER w AS k, last_value(b IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING) AS closing
    FROM counted WINDOW w AS (PARTITION BY account_id ORDER BY p, id)
)
SELECT account_id, k AS statement_no, f AS statement_issue_frequency, p AS period_start,
    CASE f WHEN 'monthly issuance' THEN last_day(p) WHEN 'weekly issuance' THEN p + 6 ELSE p END AS period_end,
    n AS postings, lag(closing) OVER (PARTITION BY account_id ORDER BY k) AS opening_balance, closing AS closing_balance
FROM carried
