-- Current accounts with decoded statement frequency and parsed opening date.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY loaded_at DESC, line_no DESC) AS rn
        FROM bank_accounts) WHERE rn = 1
)
SELECT
    account_id,
    district_id,
    CASE frequency
        WHEN 'POPLATEK MESICNE' THEN 'monthly issuance'
        WHEN 'POPLATEK TYDNE' THEN 'weekly issuance'
        WHEN 'POPLATEK PO OBRATU' THEN 'issuance after transaction'
        ELSE 'unknown' END AS statement_issue_frequency,
    CASE WHEN regexp_full_match(substr(date, 1, 6), '[0-9]{6}')
         THEN CAST(try_strptime('19' || substr(date, 1, 6), '%Y%m%d') AS DATE) END AS date_created
FROM cur
