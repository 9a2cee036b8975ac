-- Current row of every standing order, purpose codes undecoded.
SELECT order_id, account_id, bank_to, account_to, amount, k_symbol
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, line_no DESC) AS rn
    FROM standing_orders
) WHERE rn = 1
