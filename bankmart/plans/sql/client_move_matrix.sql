-- requires: dim_client_district_historical
WITH pairs AS (
    SELECT client_id,
        lag(district_id) OVER (PARTITION BY client_id ORDER BY valid_from) AS from_district_id,
        district_id AS to_district_id,
        CAST(year(valid_from) AS INTEGER) AS year,
        lag(valid_from) OVER (PARTITION BY client_id ORDER BY valid_from) AS prev_from
    FROM dim_client_district_historical
)
SELECT year, from_district_id, to_district_id, count(*) AS moves, count(DISTINCT client_id) AS clients
FROM pairs WHERE prev_from IS NOT NULL
GROUP BY 1, 2, 3
