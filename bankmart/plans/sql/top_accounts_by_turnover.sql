-- requires: fact_daily_account_closing_balance
WITH t AS (
    SELECT district_id, CAST(year(accounting_date) AS INTEGER) AS year, account_id,
        CAST(sum(absolute_transaction_value) AS DECIMAL(38,2)) AS turnover
    FROM fact_daily_account_closing_balance
    WHERE accounting_date IS NOT NULL
    GROUP BY 1, 2, 3
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY district_id, year ORDER BY turnover DESC, account_id ASC) AS INTEGER) AS rank
    FROM t
)
SELECT district_id, year, rank, account_id, turnover FROM r WHERE rank <= 10
