-- Current row of every posting id: latest load batch, then highest line.
SELECT trans_id, account_id, date, type, operation, amount, balance, k_symbol, bank, account, loaded_at, line_no
FROM (
    SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY loaded_at DESC, line_no DESC) AS rn
    FROM bank_transactions
) WHERE rn = 1
