-- Cleaned IMEIs other than '0' seen with 50 or more distinct MIDs: distinct
-- MIDs, rows and distinct projects (nulls equal).
WITH rows AS (
    SELECT CASE WHEN coalesce(regexp_extract(imei, '^([/0-9a-zA-Z_:-]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(imei, '^([/0-9a-zA-Z_:-]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END AS imei, mid, oem, product, region, operator FROM checkin_legacy
    UNION ALL
    SELECT CASE WHEN coalesce(regexp_extract(imei, '^([/0-9a-zA-Z_:-]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(imei, '^([/0-9a-zA-Z_:-]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END AS imei, mid, oem, product, region, operator FROM checkin_v5
    UNION ALL
    SELECT CASE WHEN coalesce(regexp_extract(imei, '^([/0-9a-zA-Z_:-]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(imei, '^([/0-9a-zA-Z_:-]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END AS imei, mid, oem, product, region, operator FROM checkin_open
)
SELECT imei, CAST(count(DISTINCT mid) AS BIGINT) AS distinct_mids, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(DISTINCT (oem, product, region, operator)) AS BIGINT) AS projects
FROM rows WHERE imei <> '0' GROUP BY imei HAVING count(DISTINCT mid) >= 50
