-- Loan status history; each version takes the owner and owner's district current at its opening (the lowest client id of several).
WITH bv AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id, loaded_at ORDER BY line_no DESC) AS rn
        FROM loans) WHERE rn = 1
), decoded AS (
    SELECT loan_id, loaded_at,
        CASE WHEN regexp_full_match(substr(date, 1, 6), '[0-9]{6}')
             THEN CAST(try_strptime('19' || substr(date, 1, 6), '%Y%m%d') AS DATE) END AS date_granted,
        account_id, amount AS amount_granted, duration AS loan_duration_months,
        payments AS monthly_payments_amount,
        CASE status WHEN 'A' THEN 'contract finished, no problems'
            WHEN 'B' THEN 'contract finished, loan not payed'
            WHEN 'C' THEN 'running contract, OK so far'
            WHEN 'D' THEN 'running contract, client in debt' END AS loan_status_update
    FROM bv
), flagged AS (
    SELECT *, lag(loan_status_update) OVER (PARTITION BY loan_id ORDER BY loaded_at) AS prev_s,
        row_number() OVER (PARTITION BY loan_id ORDER BY loaded_at) AS k
    FROM decoded
), versions AS (
    SELECT *, loaded_at AS valid_from,
        lead(loaded_at) OVER (PARTITION BY loan_id ORDER BY loaded_at) AS valid_to
    FROM flagged WHERE k = 1 OR prev_s IS DISTINCT FROM loan_status_update
), link_iv AS (
    SELECT disp_id, account_id, client_id, type, loaded_at AS f,
        lead(loaded_at) OVER (PARTITION BY disp_id ORDER BY loaded_at) AS t
    FROM (SELECT *, row_number() OVER (PARTITION BY disp_id, loaded_at ORDER BY line_no DESC) AS rn
          FROM dispositions) WHERE rn = 1
), client_iv AS (
    SELECT client_id, district_id, loaded_at AS f,
        lead(loaded_at) OVER (PARTITION BY client_id ORDER BY loaded_at) AS t
    FROM (SELECT *, row_number() OVER (PARTITION BY client_id, loaded_at ORDER BY line_no DESC) AS rn
          FROM bank_clients) WHERE rn = 1
)
SELECT v.loan_id, v.date_granted, v.account_id, v.amount_granted, v.loan_duration_months,
    v.monthly_payments_amount, v.loan_status_update,
    o.client_id AS primary_client_id, c.district_id, v.valid_from, v.valid_to
FROM versions v
LEFT JOIN (
    SELECT v2.loan_id, v2.valid_from, min(l.client_id) AS client_id
    FROM versions v2 JOIN link_iv l ON l.account_id = v2.account_id AND l.type = 'OWNER'
        AND l.f <= v2.valid_from AND (l.t IS NULL OR v2.valid_from < l.t)
    GROUP BY ALL
) o ON o.loan_id = v.loan_id AND o.valid_from = v.valid_from
LEFT JOIN client_iv c ON c.client_id = o.client_id
    AND c.f <= v.valid_from AND (c.t IS NULL OR v.valid_from < c.t)
