-- Current row of every loan id.
SELECT loan_id, account_id, date, amount, duration, payments, status, loaded_at, line_no
FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY loaded_at DESC, line_no DESC) AS rn
    FROM loans
) WHERE rn = 1
