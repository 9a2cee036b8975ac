-- Per raw log: rows, keys, re-sent keys, keys with changed values, lines loaded twice.
SELECT 'bank_accounts' AS table_name,
    (SELECT count(*) FROM bank_accounts) AS rows,
    (SELECT count(DISTINCT account_id) FROM bank_accounts) AS keys,
    (SELECT count(*) FROM (SELECT account_id FROM bank_accounts GROUP BY account_id HAVING count(DISTINCT loaded_at) > 1)) AS resent_keys,
    (SELECT count(*) FROM (SELECT account_id FROM (SELECT DISTINCT account_id, district_id, frequency, date FROM bank_accounts) GROUP BY account_id HAVING count(*) > 1)) AS changed_keys,
    (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM bank_accounts GROUP BY account_id, loaded_at, line_no)) AS duplicate_lines
UNION ALL
SELECT 'bank_clients' AS table_name,
    (SELECT count(*) FROM bank_clients) AS rows,
    (SELECT count(DISTINCT client_id) FROM bank_clients) AS keys,
    (SELECT count(*) FROM (SELECT client_id FROM bank_clients GROUP BY client_id HAVING count(DISTINCT loaded_at) > 1)) AS resent_keys,
    (SELECT count(*) FROM (SELECT client_id FROM (SELECT DISTINCT client_id, birth_number, district_id FROM bank_clients) GROUP BY client_id HAVING count(*) > 1)) AS changed_keys,
    (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM bank_clients GROUP BY client_id, loaded_at, line_no)) AS duplicate_lines
UNION ALL
SELECT 'dispositions' AS table_name,
    (SELECT count(*) FROM dispositions) AS rows,
    (SELECT count(DISTINCT disp_id) FROM dispositions) AS keys,
    (SELECT count(*) FROM (SELECT disp_id FROM dispositions GROUP BY disp_id HAVING count(DISTINCT loaded_at) > 1)) AS resent_keys,
    (SELECT count(*) FROM (SELECT disp_id FROM (SELECT DISTINCT disp_id, client_id, account_id, type FROM dispositions) GROUP BY disp_id HAVING count(*) > 1)) AS changed_keys,
    (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM dispositions GROUP BY disp_id, loaded_at, line_no)) AS duplicate_lines
UNION ALL
SELECT 'cards' AS table_name,
    (SELECT count(*) FROM cards) AS rows,
    (SELECT count(DISTINCT card_id) FROM cards) AS keys,
    (SELECT count(*) FROM (SELECT card_id FROM cards GROUP BY card_id HAVING count(DISTINCT loaded_at) > 1)) AS resent_keys,
    (SELECT count(*) FROM (SELECT card_id FROM (SELECT DISTINCT card_id, disp_id, type, issued FROM cards) GROUP BY card_id HAVING count(*) > 1)) AS changed_keys,
    (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM cards GROUP BY card_id, loaded_at, line_no)) AS duplicate_lines
UNION ALL
SELECT 'loans' AS table_name,
    (SELECT count(*) FROM loans) AS rows,
    (SELECT count(DISTINCT loan_id) FROM loans) AS keys,
    (SELECT count(*) FROM (SELECT loan_id FROM loans GROUP BY loan_id HAVING count(DISTINCT loaded_at) > 1)) AS resent_keys,
    (SELECT count(*) FROM (SELECT loan_id FROM (SELECT DISTINCT loan_id, account_id, date, amount, duration, payments, status FROM loans) GROUP BY loan_id HAVING count(*) > 1)) AS changed_keys,
    (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM loans GROUP BY loan_id, loaded_at, line_no)) AS duplicate_lines
UNION ALL
SELECT 'standing_orders' AS table_name,
    (SELECT count(*) FROM standing_orders) AS rows,
    (SELECT count(DISTINCT order_id) FROM standing_orders) AS keys,
    (SELECT count(*) FROM (SELECT order_id FROM standing_orders GROUP BY order_id HAVING count(DISTINCT loaded_at) > 1)) AS resent_keys,
    (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT order_id, account_id, bank_to, account_to, amount, k_symbol FROM standing_orders) GROUP BY order_id HAVING count(*) > 1)) AS changed_keys,
    (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM standing_orders GROUP BY order_id, loaded_at, line_no)) AS duplicate_lines
UNION ALL
SELECT 'bank_transactions' AS table_name,
    (SELECT count(*) FROM bank_transactions) AS rows,
    (SELECT count(DISTINCT trans_id) FROM bank_transactions) AS keys,
    (SELECT count(*) FROM (SELECT trans_id FROM bank_transactions GROUP BY trans_id HAVING count(DISTINCT loaded_at) > 1)) AS resent_keys,
    (SELECT count(*) FROM (SELECT trans_id FROM (SELECT DISTINCT trans_id, account_id, date, type, operation, amount, balance, k_symbol, bank, account FROM bank_transactions) GROUP BY trans_id HAVING count(*) > 1)) AS changed_keys,
    (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM bank_transactions GROUP BY trans_id, loaded_at, line_no)) AS duplicate_lines
