-- Values each lookup does not resolve, with their row counts.
WITH places AS (
    SELECT province_zh, city_zh FROM device_regions
    UNION ALL SELECT province_zh, city_zh FROM checkin_open
),
checkins AS (
    SELECT brands, secondOperator FROM checkin_legacy
    UNION ALL SELECT brands, secondOperator FROM checkin_v5
    UNION ALL SELECT brands, secondOperator FROM checkin_open
)
SELECT 'province' AS lookup, province_zh AS value, CAST(count(*) AS BIGINT) AS rows FROM places
WHERE province_zh IS NOT NULL AND province_zh NOT IN (
    SELECT province_zh FROM province_names WHERE province_zh IS NOT NULL AND province_en IS NOT NULL)
GROUP BY province_zh
UNION ALL
SELECT 'city', city_zh, CAST(count(*) AS BIGINT) FROM places
WHERE city_zh IS NOT NULL AND city_zh NOT IN (
    SELECT city_zh FROM city_names WHERE city_zh IS NOT NULL AND city_en IS NOT NULL)
GROUP BY city_zh
UNION ALL
SELECT 'carrier', brands, CAST(count(*) AS BIGINT) FROM checkins
WHERE brands IS NOT NULL AND brands NOT IN (
    SELECT mcc_mac FROM carrier_names WHERE mcc_mac IS NOT NULL AND operator_en IS NOT NULL)
GROUP BY brands
UNION ALL
SELECT 'sim2', secondOperator, CAST(count(*) AS BIGINT) FROM checkins
WHERE secondOperator IS NOT NULL AND secondOperator NOT IN (
    SELECT mcc_mac FROM carrier_names WHERE mcc_mac IS NOT NULL)
GROUP BY secondOperator
