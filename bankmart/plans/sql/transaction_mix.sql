-- requires: stg_transactions
SELECT CAST(year(transaction_date) AS INTEGER) AS year, transaction_type, transaction_operation,
    transaction_characterisation, count(*) AS postings,
    CAST(sum(transaction_amount) AS DECIMAL(38,2)) AS total_amount
FROM stg_transactions
GROUP BY 1, 2, 3, 4
