-- Raw code values outside their code list, with current-row counts.
WITH
acc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY loaded_at DESC, line_no DESC) rn FROM bank_accounts) WHERE rn = 1),
dsp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY disp_id ORDER BY loaded_at DESC, line_no DESC) rn FROM dispositions) WHERE rn = 1),
lns AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY loaded_at DESC, line_no DESC) rn FROM loans) WHERE rn = 1),
trx AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY loaded_at DESC, line_no DESC) rn FROM bank_transactions) WHERE rn = 1)
SELECT 'bank_accounts' AS table_name, 'frequency' AS column_name, frequency AS raw_value, count(*) AS occurrences
FROM acc WHERE frequency IS NULL OR frequency NOT IN ('POPLATEK MESICNE', 'POPLATEK TYDNE', 'POPLATEK PO OBRATU') GROUP BY 3
UNION ALL
SELECT 'dispositions', 'type', type, count(*)
FROM dsp WHERE type IS NULL OR type NOT IN ('OWNER', 'DISPONENT') GROUP BY 3
UNION ALL
SELECT 'loans', 'status', status, count(*)
FROM lns WHERE status IS NULL OR status NOT IN ('A', 'B', 'C', 'D') GROUP BY 3
UNION ALL
SELECT 'bank_transactions', 'type', type, count(*)
FROM trx WHERE type IS NULL OR type NOT IN ('PRIJEM', 'VYDAJ') GROUP BY 3
UNION ALL
SELECT 'bank_transactions', 'operation', operation, count(*)
FROM trx WHERE operation IS NULL OR operation NOT IN ('VYBER KARTOU', 'VKLAD', 'PREVOD Z UCTU', 'VYBER', 'PREVOD NA UCET') GROUP BY 3
UNION ALL
SELECT 'bank_transactions', 'k_symbol', k_symbol, count(*)
FROM trx WHERE k_symbol IS NULL OR k_symbol NOT IN ('POJISTNE', 'SLUZBY', 'UROK', 'SANKC. UROK', 'SIPO', 'DUCHOD', 'UVER') GROUP BY 3
