-- Postings whose balance is not the previous posting's balance plus or minus their amount.
-- requires: latest_transactions
WITH ordered AS (
    SELECT account_id, trans_id, type, amount, balance,
        lag(trans_id) OVER (PARTITION BY account_id ORDER BY trans_id) AS previous_trans_id,
        lag(balance) OVER (PARTITION BY account_id ORDER BY trans_id) AS previous_balance
    FROM latest_transactions
), checked AS (
    SELECT *, CAST(previous_balance + CASE WHEN type = 'PRIJEM' THEN amount ELSE -amount END AS DECIMAL(38,2)) AS expected_balance
    FROM ordered
    WHERE previous_trans_id IS NOT NULL AND type IN ('PRIJEM', 'VYDAJ', 'VYBER')
      AND balance IS NOT NULL AND previous_balance IS NOT NULL
)
SELECT account_id, trans_id, previous_trans_id, expected_balance, balance
FROM checked WHERE balance <> expected_balance
