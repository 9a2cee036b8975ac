-- Clients who moved, and the last earlier balance of each account they own, by month and district.
-- requires: dim_client_district_historical, dim_disposition, stg_transactions
WITH moves AS (
    SELECT * FROM (
        SELECT client_id, district_id AS entered, valid_from, valid_from::DATE AS day,
            lag(district_id) OVER w AS was, row_number() OVER w AS k
        FROM dim_client_district_historical WINDOW w AS (PARTITION BY client_id ORDER BY valid_from)) WHERE k > 1
), balances AS (
    SELECT m.client_id, m.valid_from, o.account_id,
        arg_max(t.account_balance_after_transaction, (t.transaction_date, t.transaction_id)) AS b
    FROM moves m JOIN (SELECT DISTINCT client_id, account_id FROM dim_disposition WHERE type = 'OWNER') o USING (client_id)
    JOIN stg_transactions t ON t.account_id = o.account_id AND t.transaction_date < m.day
        AND t.account_balance_after_transaction IS NOT NULL
    GROUP BY ALL
), owned AS (
    SELECT client_id, valid_from, sum(b) AS b FROM balances GROUP BY ALL
), ends AS (
    SELECT entered AS district_id, date_trunc('month', day)::DATE AS month, 1 AS i, 0 AS o, b FROM moves LEFT JOIN owned USING (client_id, valid_from)
    UNION ALL
    SELECT was, date_trunc('month', day)::DATE, 0, 1, b FROM moves LEFT JOIN owned USING (client_id, valid_from)
)
SELECT district_id, month, sum(i)::BIGINT AS clients_in, sum(o)::BIGINT AS clients_out, sum(i - o)::BIGINT AS net_clients,
    coalesce(sum(b) FILTER (WHERE i = 1), 0) AS balance_in, coalesce(sum(b) FILTER (WHERE o = 1), 0) AS balance_out,
    coalesce(sum(b) FILTER (WHERE i = 1), 0) - coalesce(sum(b) FILTER (WHERE o = 1), 0) AS net_balance
FROM ends GROUP BY ALL
