-- Current rows whose foreign key has no current parent row.
WITH
acc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY loaded_at DESC, line_no DESC) rn FROM bank_accounts) WHERE rn = 1),
cli AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY loaded_at DESC, line_no DESC) rn FROM bank_clients) WHERE rn = 1),
dsp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY disp_id ORDER BY loaded_at DESC, line_no DESC) rn FROM dispositions) WHERE rn = 1),
crd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY loaded_at DESC, line_no DESC) rn FROM cards) WHERE rn = 1),
lns AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY loaded_at DESC, line_no DESC) rn FROM loans) WHERE rn = 1),
ord AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, line_no DESC) rn FROM standing_orders) WHERE rn = 1),
trx AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY loaded_at DESC, line_no DESC) rn FROM bank_transactions) WHERE rn = 1)
SELECT 'bank_transactions' AS child_table, CAST(trans_id AS VARCHAR) AS child_key, 'account_id' AS ref_column, account_id AS ref_value
FROM trx WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM acc)
UNION ALL
SELECT 'loans', CAST(loan_id AS VARCHAR), 'account_id', account_id
FROM lns WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM acc)
UNION ALL
SELECT 'standing_orders', CAST(order_id AS VARCHAR), 'account_id', account_id
FROM ord WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM acc)
UNION ALL
SELECT 'dispositions', CAST(disp_id AS VARCHAR), 'account_id', account_id
FROM dsp WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM acc)
UNION ALL
SELECT 'dispositions', CAST(disp_id AS VARCHAR), 'client_id', CAST(client_id AS VARCHAR)
FROM dsp WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM cli)
UNION ALL
SELECT 'cards', CAST(card_id AS VARCHAR), 'disp_id', CAST(disp_id AS VARCHAR)
FROM crd WHERE disp_id IS NOT NULL AND disp_id NOT IN (SELECT disp_id FROM dsp)
UNION ALL
SELECT 'bank_accounts', account_id, 'district_id', CAST(district_id AS VARCHAR)
FROM acc WHERE district_id IS NOT NULL AND district_id NOT IN (SELECT a1 FROM bank_districts)
UNION ALL
SELECT 'bank_clients', CAST(client_id AS VARCHAR), 'district_id', CAST(district_id AS VARCHAR)
FROM cli WHERE district_id IS NOT NULL AND district_id NOT IN (SELECT a1 FROM bank_districts)
