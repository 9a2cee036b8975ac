-- Per staged date column: current rows, null text and text that parses to no date.
-- requires: stg_clients
WITH
acc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY loaded_at DESC, line_no DESC) rn FROM bank_accounts) WHERE rn = 1),
cli AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY loaded_at DESC, line_no DESC) rn FROM bank_clients) WHERE rn = 1),
crd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY loaded_at DESC, line_no DESC) rn FROM cards) WHERE rn = 1),
lns AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY loaded_at DESC, line_no DESC) rn FROM loans) WHERE rn = 1),
trx AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY loaded_at DESC, line_no DESC) rn FROM bank_transactions) WHERE rn = 1)
SELECT 'bank_accounts' AS table_name, 'date' AS column_name, count(*) AS rows,
    count(*) FILTER (WHERE date IS NULL) AS null_values,
    count(*) FILTER (WHERE date IS NOT NULL AND NOT coalesce(regexp_full_match(substr(date, 1, 6), '[0-9]{6}')
        AND try_strptime('19' || substr(date, 1, 6), '%Y%m%d') IS NOT NULL, false)) AS invalid_values
FROM acc
UNION ALL
SELECT 'bank_clients', 'birth_number', count(*),
    count(*) FILTER (WHERE c.birth_number IS NULL),
    count(*) FILTER (WHERE c.birth_number IS NOT NULL AND s.date_of_birth IS NULL)
FROM cli c JOIN stg_clients s ON c.client_id = s.client_id
UNION ALL
SELECT 'cards', 'issued', count(*),
    count(*) FILTER (WHERE issued IS NULL),
    count(*) FILTER (WHERE issued IS NOT NULL AND NOT coalesce(regexp_full_match(substr(issued, 1, 6), '[0-9]{6}')
        AND try_strptime('19' || substr(issued, 1, 6), '%Y%m%d') IS NOT NULL, false))
FROM crd
UNION ALL
SELECT 'loans', 'date', count(*),
    count(*) FILTER (WHERE date IS NULL),
    count(*) FILTER (WHERE date IS NOT NULL AND NOT coalesce(regexp_full_match(substr(date, 1, 6), '[0-9]{6}')
        AND try_strptime('19' || substr(date, 1, 6), '%Y%m%d') IS NOT NULL, false))
FROM lns
UNION ALL
SELECT 'bank_transactions', 'date', count(*),
    count(*) FILTER (WHERE date IS NULL),
    count(*) FILTER (WHERE date IS NOT NULL AND NOT coalesce(regexp_full_match(substr(date, 1, 6), '[0-9]{6}')
        AND try_strptime('19' || substr(date, 1, 6), '%Y%m%d') IS NOT NULL, false))
FROM trx
