-- Partner accounts receiving at least 0.0001 of all remittances to other banks, with exact counts.
-- requires: stg_transactions
WITH r AS (
    SELECT bank_code, partner_account_id FROM stg_transactions
    WHERE transaction_operation = 'remittance to another bank'
      AND partner_account_id IS NOT NULL AND partner_account_id <> ''
)
SELECT bank_code, partner_account_id, count(*) AS remittances
FROM r GROUP BY 1, 2
HAVING count(*) >= 0.0001 * (SELECT count(*) FROM r)
