-- Current loans with parsed grant date and decoded status (unknown codes are null).
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY loaded_at DESC, line_no DESC) AS rn
        FROM loans) WHERE rn = 1
)
SELECT
    loan_id,
    CASE WHEN regexp_full_match(substr(date, 1, 6), '[0-9]{6}')
         THEN CAST(try_strptime('19' || substr(date, 1, 6), '%Y%m%d') AS DATE) END AS date_granted,
    account_id,
    amount AS amount_granted,
    duration AS loan_duration_months,
    payments AS monthly_payments_amount,
    CASE status
        WHEN 'A' THEN 'contract finished, no problems'
        WHEN 'B' THEN 'contract finished, loan not payed'
        WHEN 'C' THEN 'running contract, OK so far'
        WHEN 'D' THEN 'running contract, client in debt' END AS loan_status_update
FROM cur
