-- Clients without ids, at the first level of detail that ten clients share.
-- requires: dim_client, stg_districts, dim_disposition, dim_credit_card, stg_loans
WITH clients AS (
    SELECT c.client_id, c.sex, year(c.date_of_birth)::INTEGER AS born, (year(c.date_of_birth) // 10 * 10)::INTEGER AS decade,
        c.district_id, s.region,
        c.client_id IN (SELECT client_id FROM dim_disposition JOIN dim_credit_card USING (disposition_id) WHERE client_id IS NOT NULL) AS has_card,
        c.client_id IN (SELECT client_id FROM dim_disposition d JOIN stg_loans l USING (account_id) WHERE d.type = 'OWNER' AND client_id IS NOT NULL) AS has_loan
    FROM dim_client c LEFT JOIN stg_districts s USING (district_id)
), first AS (
    SELECT *, count(*) OVER (PARTITION BY sex, born, district_id, region) >= 10 AS hidden FROM clients
), second AS (
    SELECT * EXCLUDE (hidden), count(*) OVER (PARTITION BY sex, decade, region) >= 10 AS hidden FROM first WHERE NOT hidden
), third AS (
    SELECT * EXCLUDE (hidden), count(*) OVER (PARTITION BY sex, decade) >= 10 AS hidden FROM second WHERE NOT hidden
)
SELECT 1 AS level, sex, born AS born_from, born AS born_to, district_id, region, has_card, has_loan FROM first WHERE hidden
UNION ALL SELECT 2, sex, decade, decade + 9, NULL, region, has_card, has_loan FROM second WHERE hidden
UNION ALL SELECT 3, sex, decade, decade + 9, NULL, NULL, has_card, has_loan FROM third WHERE hidden
UNION ALL SELECT 4, NULL, NULL, NULL, NULL, NULL, has_card, has_loan FROM third WHERE NOT hidden
