-- requires: dim_client, dim_disposition, dim_credit_card, stg_loans, stg_transactions
WITH owned AS (
    SELECT DISTINCT client_id, account_id FROM dim_disposition WHERE type = 'OWNER'
), last_balance AS (
    SELECT account_id, arg_max_null(account_balance_after_transaction, transaction_id) AS bal
    FROM stg_transactions GROUP BY account_id
), per_client AS (
    SELECT o.client_id,
        count(*) AS owned_accounts,
        sum((SELECT count(*) FROM stg_loans l WHERE l.account_id = o.account_id)) AS loans,
        sum(b.bal) AS owned_balance
    FROM owned o LEFT JOIN last_balance b ON o.account_id = b.account_id
    GROUP BY o.client_id
)
SELECT c.client_id, c.district_id,
    coalesce(p.owned_accounts, 0) AS owned_accounts,
    (SELECT count(DISTINCT account_id) FROM dim_disposition d WHERE d.client_id = c.client_id AND d.type = 'DISPONENT') AS co_held_accounts,
    (SELECT count(*) FROM dim_credit_card k JOIN dim_disposition d ON k.disposition_id = d.disposition_id
      WHERE d.client_id = c.client_id) AS cards,
    CAST(coalesce(p.loans, 0) AS BIGINT) AS loans,
    CAST(coalesce(p.owned_balance, 0) AS DECIMAL(38,2)) AS owned_balance
FROM dim_client c LEFT JOIN per_client p ON c.client_id = p.client_id
