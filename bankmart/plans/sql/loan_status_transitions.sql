-- requires: fact_loan_event
WITH pairs AS (
    SELECT loan_id,
        lag(loan_status_update) OVER (PARTITION BY loan_id ORDER BY valid_from) AS from_status,
        loan_status_update AS to_status,
        epoch(valid_from) - epoch(lag(valid_from) OVER (PARTITION BY loan_id ORDER BY valid_from)) AS secs
    FROM fact_loan_event
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT loan_id) AS loans,
    avg(secs) / 86400.0 AS mean_days_in_from_status
FROM pairs WHERE secs IS NOT NULL
GROUP BY 1, 2
