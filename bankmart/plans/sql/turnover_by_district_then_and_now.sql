-- Turnover by year, by the owner's district on the posting's day and by the current one.
-- requires: fact_transaction, dim_client_district_historical
WITH f AS (
    SELECT * FROM fact_transaction WHERE transaction_date IS NOT NULL AND primary_client_id IS NOT NULL
), days AS (
    SELECT DISTINCT primary_client_id, transaction_date FROM f
), ranked AS (
    SELECT d.*, h.district_id, row_number() OVER (
        PARTITION BY d.primary_client_id, d.transaction_date
        ORDER BY h.valid_from::DATE <= d.transaction_date DESC,
            CASE WHEN h.valid_from::DATE <= d.transaction_date THEN h.valid_from END DESC, h.valid_from) AS rn
    FROM days d LEFT JOIN dim_client_district_historical h ON h.client_id = d.primary_client_id
)
SELECT year(f.transaction_date) AS year, r.district_id AS district_then, f.district_id AS district_now,
    count(*) AS postings, coalesce(sum(f.transaction_amount), 0) AS turnover
FROM f JOIN ranked r ON r.rn = 1 AND r.primary_client_id = f.primary_client_id AND r.transaction_date = f.transaction_date
GROUP BY ALL
