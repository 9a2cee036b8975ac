-- requires: permanent_orders
SELECT account_id, k_symbol, count(*) AS orders,
    CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount,
    count(DISTINCT bank_to) AS partner_banks
FROM permanent_orders
GROUP BY 1, 2
