-- District file: opaque A1..A16 text to named, typed columns; '?' or empty is null.
SELECT
    CAST(a1 AS BIGINT) AS district_id,
    a2 AS district_name,
    a3 AS region,
    TRY_CAST(NULLIF(NULLIF(trim(a4), ''), '?') AS BIGINT) AS num_inhabitants,
    TRY_CAST(NULLIF(NULLIF(trim(a5), ''), '?') AS BIGINT) AS num_municipalities_less_499,
    TRY_CAST(NULLIF(NULLIF(trim(a6), ''), '?') AS BIGINT) AS num_municipalities_500_1999,
    TRY_CAST(NULLIF(NULLIF(trim(a7), ''), '?') AS BIGINT) AS num_municipalities_2000_9999,
    TRY_CAST(NULLIF(NULLIF(trim(a8), ''), '?') AS BIGINT) AS num_municipalities_gt_10000,
    TRY_CAST(NULLIF(NULLIF(trim(a9), ''), '?') AS BIGINT) AS num_cities,
    TRY_CAST(NULLIF(NULLIF(trim(a10), ''), '?') AS DOUBLE) AS urban_ratio,
    TRY_CAST(NULLIF(NULLIF(trim(a11), ''), '?') AS DECIMAL(18,2)) AS average_salary,
    TRY_CAST(NULLIF(NULLIF(trim(a12), ''), '?') AS DOUBLE) AS unemployment_rate_95,
    TRY_CAST(NULLIF(NULLIF(trim(a13), ''), '?') AS DOUBLE) AS unemployment_rate_96,
    TRY_CAST(NULLIF(NULLIF(trim(a14), ''), '?') AS BIGINT) AS entrepreneurs_per_1000,
    TRY_CAST(NULLIF(NULLIF(trim(a15), ''), '?') AS BIGINT) AS num_crimes_95,
    TRY_CAST(NULLIF(NULLIF(trim(a16), ''), '?') AS BIGINT) AS num_crimes_96
FROM bank_districts
