-- Per batch: postings first arriving in it, how many arrived more than a day after their date.
WITH first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY loaded_at ASC, line_no DESC) AS rn
        FROM bank_transactions) WHERE rn = 1
), lagged AS (
    SELECT loaded_at,
        CAST(CAST(loaded_at AS DATE) - CASE WHEN regexp_full_match(substr(date, 1, 6), '[0-9]{6}')
             THEN CAST(try_strptime('19' || substr(date, 1, 6), '%Y%m%d') AS DATE) END AS INTEGER) AS lag_days
    FROM first
)
SELECT loaded_at, count(*) AS first_arrivals, count(*) FILTER (WHERE lag_days > 1) AS late_postings,
    max(lag_days) AS max_lag_days
FROM lagged GROUP BY loaded_at
