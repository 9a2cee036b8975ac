-- Client district history: a version per run of batches with the same district (null-safe).
-- requires: stg_districts
WITH bv AS (
    SELECT client_id, district_id, loaded_at FROM (
        SELECT *, row_number() OVER (PARTITION BY client_id, loaded_at ORDER BY line_no DESC) AS rn
        FROM bank_clients) WHERE rn = 1
), flagged AS (
    SELECT *, lag(district_id) OVER (PARTITION BY client_id ORDER BY loaded_at) AS prev_d,
        row_number() OVER (PARTITION BY client_id ORDER BY loaded_at) AS k
    FROM bv
), starts AS (
    SELECT client_id, district_id, loaded_at FROM flagged WHERE k = 1 OR prev_d IS DISTINCT FROM district_id
)
SELECT s.client_id, s.district_id, d.district_name, s.loaded_at AS valid_from,
    lead(s.loaded_at) OVER (PARTITION BY s.client_id ORDER BY s.loaded_at) AS valid_to
FROM starts s LEFT JOIN stg_districts d ON s.district_id = d.district_id
