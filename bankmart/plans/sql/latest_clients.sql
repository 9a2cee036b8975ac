-- Current row of every client id.
SELECT client_id, birth_number, district_id, loaded_at, line_no
FROM (
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY loaded_at DESC, line_no DESC) AS rn
    FROM bank_clients
) WHERE rn = 1
