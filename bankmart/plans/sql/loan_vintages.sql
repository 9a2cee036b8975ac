-- Loans by quarter of grant: how many had gone bad by the end of each later quarter.
-- requires: stg_loans, fact_loan_event
WITH granted AS (
    SELECT l.loan_id, date_trunc('quarter', l.date_granted)::DATE AS cohort,
        (SELECT min(e.valid_from) FROM fact_loan_event e
         WHERE e.loan_id = l.loan_id
           AND e.loan_status_update IN ('contract finished, loan not payed', 'running contract, client in debt')) AS bad_from
    FROM stg_loans l
    WHERE l.date_granted IS NOT NULL
), quarters AS (
    SELECT DISTINCT cohort, unnest(generate_series(cohort::TIMESTAMP, (SELECT max(loaded_at)::TIMESTAMP FROM loans), INTERVAL 3 MONTH)) AS quarter
    FROM granted
)
SELECT cohort, date_diff('quarter', cohort, quarter::DATE)::INTEGER AS age_quarters,
    count(*) AS loans,
    count(*) FILTER (bad_from < quarter + INTERVAL 3 MONTH) AS bad_loans,
    (count(*) FILTER (bad_from < quarter + INTERVAL 3 MONTH))::DOUBLE / count(*) AS bad_share
FROM quarters JOIN granted USING (cohort)
GROUP BY cohort, quarter
