-- requires: stg_accounts
SELECT account_id, district_id, statement_issue_frequency, date_created FROM stg_accounts
