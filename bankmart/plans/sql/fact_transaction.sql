-- Postings once per owner of the account (type exactly 'OWNER'), with the owner's current district.
-- requires: stg_transactions, dim_disposition, dim_client
SELECT
    t.transaction_id, t.account_id, t.transaction_date, t.transaction_type, t.transaction_operation,
    t.transaction_amount, t.account_balance_after_transaction, t.transaction_characterisation,
    t.bank_code, t.partner_account_id,
    c.district_id,
    o.client_id AS primary_client_id
FROM stg_transactions t
LEFT JOIN (SELECT account_id, client_id FROM dim_disposition WHERE type = 'OWNER') o
       ON t.account_id = o.account_id
LEFT JOIN dim_client c ON o.client_id = c.client_id
