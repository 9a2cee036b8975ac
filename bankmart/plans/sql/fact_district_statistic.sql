-- requires: stg_districts
SELECT district_id, 1995 AS year, unemployment_rate_in_95 AS unemployment_rate,
       number_of_committed_crimes_in_95 AS number_of_committed_crimes
FROM stg_districts
UNION ALL
SELECT district_id, 1996 AS year, unemployment_rate_in_96, number_of_committed_crimes_in_96
FROM stg_districts
