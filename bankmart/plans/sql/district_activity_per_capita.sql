-- requires: stg_districts, dim_account, stg_transactions
WITH acc AS (
    SELECT a.district_id, a.account_id,
        (SELECT count(*) FROM stg_transactions t WHERE t.account_id = a.account_id) AS postings
    FROM dim_account a
), per_district AS (
    SELECT district_id, count(*) AS accounts, sum(postings) AS postings FROM acc GROUP BY district_id
)
SELECT d.district_id, coalesce(p.accounts, 0) AS accounts, CAST(coalesce(p.postings, 0) AS BIGINT) AS postings,
    CASE WHEN d.number_of_inhabitants IS NOT NULL AND d.number_of_inhabitants <> 0
         THEN CAST(coalesce(p.postings, 0) AS DOUBLE) * 1000 / d.number_of_inhabitants END AS postings_per_1000_inhabitants,
    d.unemployment_rate_in_96
FROM stg_districts d LEFT JOIN per_district p ON d.district_id = p.district_id
