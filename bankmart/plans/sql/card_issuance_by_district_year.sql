-- requires: dim_credit_card, dim_disposition, dim_client
SELECT c.district_id, CAST(year(k.date_of_issue) AS INTEGER) AS year, k.credit_card_type, count(*) AS cards
FROM dim_credit_card k
LEFT JOIN dim_disposition d ON k.disposition_id = d.disposition_id
LEFT JOIN dim_client c ON d.client_id = c.client_id
GROUP BY 1, 2, 3
