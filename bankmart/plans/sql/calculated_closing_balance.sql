-- Running sums of signed amounts per account, anchored at the first posting that has a balance.
-- requires: latest_transactions
WITH p AS (
    SELECT account_id, trans_id, balance,
        CASE type WHEN 'PRIJEM' THEN coalesce(amount, 0) WHEN 'VYDAJ' THEN -coalesce(amount, 0)
            WHEN 'VYBER' THEN -coalesce(amount, 0) ELSE 0 END AS e,
        CASE WHEN regexp_full_match(substr(date, 1, 6), '[0-9]{6}')
            THEN try_strptime('19' || substr(date, 1, 6), '%Y%m%d')::DATE END AS d
    FROM latest_transactions
), dated AS (
    SELECT * EXCLUDE d, coalesce(last_value(d IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING),
        first_value(d IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS d
    FROM p WINDOW w AS (PARTITION BY account_id ORDER BY trans_id)
), summed AS (
    SELECT *, sum(e) OVER (PARTITION BY account_id ORDER BY d, trans_id) AS total FROM dated WHERE d IS NOT NULL
), started AS (
    SELECT account_id, arg_min(balance - total, (d, trans_id)) FILTER (balance IS NOT NULL) AS start FROM summed GROUP BY ALL
), days AS (
    SELECT account_id, d, max({'id': trans_id, 't': total}).t AS total, max({'id': trans_id, 'b': balance}).b AS recorded
    FROM summed GROUP BY ALL
)
SELECT account_id, d AS accounting_date, start + total AS calculated_balance, recorded AS recorded_balance,
    recorded - start - total AS difference
FROM days JOIN started USING (account_id)
