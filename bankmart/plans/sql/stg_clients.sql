-- Current clients with sex and date of birth decoded from the birth number.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY loaded_at DESC, line_no DESC) AS rn
        FROM bank_clients) WHERE rn = 1
), parts AS (
    SELECT client_id, district_id,
        substr(birth_number, 1, 2) AS yy, substr(birth_number, 3, 2) AS mm, substr(birth_number, 5, 2) AS dd
    FROM cur
)
SELECT
    client_id,
    district_id,
    CASE WHEN regexp_full_match(mm, '[0-9]{2}') AND TRY_CAST(mm AS INTEGER) > 50 THEN 'F' ELSE 'M' END AS sex,
    CASE WHEN regexp_full_match(yy, '[0-9]{2}') AND regexp_full_match(mm, '[0-9]{2}') AND regexp_full_match(dd, '[0-9]{2}')
         THEN CAST(try_strptime(
            '19' || yy
            || lpad(CAST(CASE WHEN TRY_CAST(mm AS INTEGER) > 50 THEN TRY_CAST(mm AS INTEGER) - 50 ELSE TRY_CAST(mm AS INTEGER) END AS VARCHAR), 2, '0')
            || dd, '%Y%m%d') AS DATE) END AS date_of_birth
FROM parts
