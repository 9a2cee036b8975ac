-- Account days restated after their first batch: the highest living posting after every batch that touched the day.
WITH sent AS (
    SELECT trans_id, account_id, balance, loaded_at AS f,
        CASE WHEN regexp_full_match(substr(date, 1, 6), '[0-9]{6}')
            THEN try_strptime('19' || substr(date, 1, 6), '%Y%m%d')::DATE END AS d,
        lead(loaded_at) OVER (PARTITION BY trans_id ORDER BY loaded_at) AS t
    FROM (SELECT *, row_number() OVER (PARTITION BY trans_id, loaded_at ORDER BY line_no DESC) AS n FROM bank_transactions)
    WHERE n = 1
), touched AS (
    SELECT DISTINCT account_id, d, unnest([f, t]) AS batch FROM sent WHERE d IS NOT NULL
), closing AS (
    SELECT e.account_id, e.d, e.batch, max({'id': s.trans_id, 'b': s.balance}).b AS b
    FROM touched e LEFT JOIN sent s ON s.account_id = e.account_id AND s.d = e.d AND s.f <= e.batch AND (s.t IS NULL OR e.batch < s.t)
    WHERE e.batch IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, row_number() OVER w AS k, lag(b) OVER w AS was FROM closing WINDOW w AS (PARTITION BY account_id, d ORDER BY batch)
)
SELECT account_id, d AS accounting_date, min(batch) AS first_published_at, max(b) FILTER (k = 1) AS first_balance,
    count(*) FILTER (k > 1 AND b IS DISTINCT FROM was) AS restatements,
    max(batch) FILTER (k > 1 AND b IS DISTINCT FROM was) AS last_restated_at, arg_max_null(b, batch) AS final_balance
FROM compared GROUP BY ALL HAVING restatements > 0
