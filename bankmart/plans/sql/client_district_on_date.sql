-- District of each client as known at 1996-07-01 00:00 UTC, and when that version opened.
-- requires: stg_districts
WITH known AS (
    SELECT * FROM bank_clients WHERE loaded_at <= TIMESTAMPTZ '1996-07-01 00:00:00+00'
), bv AS (
    SELECT client_id, district_id, loaded_at FROM (
        SELECT *, row_number() OVER (PARTITION BY client_id, loaded_at ORDER BY line_no DESC) AS rn
        FROM known) WHERE rn = 1
), flagged AS (
    SELECT *, lag(district_id) OVER (PARTITION BY client_id ORDER BY loaded_at) AS prev_d,
        row_number() OVER (PARTITION BY client_id ORDER BY loaded_at) AS k,
        row_number() OVER (PARTITION BY client_id ORDER BY loaded_at DESC) AS last_k
    FROM bv
), starts AS (
    SELECT client_id, loaded_at FROM flagged WHERE k = 1 OR prev_d IS DISTINCT FROM district_id
)
SELECT f.client_id, f.district_id, d.district_name,
    (SELECT max(s.loaded_at) FROM starts s WHERE s.client_id = f.client_id) AS version_from
FROM flagged f LEFT JOIN stg_districts d ON f.district_id = d.district_id
WHERE f.last_k = 1
