-- Cleaned district demographics with descriptive names and the entrepreneur ratio.
-- requires: map_district_headers
SELECT
    district_id,
    district_name,
    region,
    num_inhabitants AS number_of_inhabitants,
    num_municipalities_less_499 AS number_of_municipalities_fewer_than_499_inhabitants,
    num_municipalities_500_1999 AS number_of_municipalities_between_500_and_1999_inhabitants,
    num_municipalities_2000_9999 AS number_of_municipalities_between_2000_and_9999_inhabitants,
    num_municipalities_gt_10000 AS number_of_municipalities_greater_than_10000_inhabitants,
    num_cities AS number_of_cities,
    urban_ratio,
    average_salary,
    unemployment_rate_95 AS unemployment_rate_in_95,
    unemployment_rate_96 AS unemployment_rate_in_96,
    CAST(entrepreneurs_per_1000 AS DOUBLE) / 1000 AS ratio_of_enterpreneurs,
    num_crimes_95 AS number_of_committed_crimes_in_95,
    num_crimes_96 AS number_of_committed_crimes_in_96
FROM map_district_headers
