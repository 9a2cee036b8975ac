-- Current postings with parsed date and decoded type, operation and purpose.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY loaded_at DESC, line_no DESC) AS rn
        FROM bank_transactions) WHERE rn = 1
)
SELECT
    trans_id AS transaction_id,
    account_id,
    CASE WHEN regexp_full_match(substr(date, 1, 6), '[0-9]{6}')
         THEN CAST(try_strptime('19' || substr(date, 1, 6), '%Y%m%d') AS DATE) END AS transaction_date,
    CASE type WHEN 'PRIJEM' THEN 'credit' WHEN 'VYDAJ' THEN 'withdrawal' ELSE 'unknown' END AS transaction_type,
    CASE operation
        WHEN 'VYBER KARTOU' THEN 'credit card withdrawal'
        WHEN 'VKLAD' THEN 'credit in cash'
        WHEN 'PREVOD Z UCTU' THEN 'collection from another bank'
        WHEN 'VYBER' THEN 'withdrawal in cash'
        WHEN 'PREVOD NA UCET' THEN 'remittance to another bank'
        ELSE 'unknown' END AS transaction_operation,
    amount AS transaction_amount,
    balance AS account_balance_after_transaction,
    CASE k_symbol
        WHEN 'POJISTNE' THEN 'insurance payment'
        WHEN 'SLUZBY' THEN 'payment for statement'
        WHEN 'UROK' THEN 'interest credited'
        WHEN 'SANKC. UROK' THEN 'sanction interest if negative balance'
        WHEN 'SIPO' THEN 'household'
        WHEN 'DUCHOD' THEN 'old' || chr(173) || 'age pension'
        WHEN 'UVER' THEN 'loan payment'
        ELSE '' END AS transaction_characterisation,
    bank AS bank_code,
    account AS partner_account_id
FROM cur
