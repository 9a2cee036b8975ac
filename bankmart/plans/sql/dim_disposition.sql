-- requires: stg_dispositions
SELECT disposition_id, client_id, account_id, type FROM stg_dispositions
