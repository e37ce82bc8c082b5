-- Per check-in table and day: dual-SIM check-ins (valid cleaned IMEI, non-empty
-- other IMEI, the two different) and those with the greater IMEI first.
WITH rows AS (
    SELECT 'checkin_legacy' AS table_name, pt, CASE WHEN coalesce(regexp_extract(imei, '^([/0-9a-zA-Z_:-]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(imei, '^([/0-9a-zA-Z_:-]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END AS a, CO4 AS b FROM checkin_legacy
    UNION ALL
    SELECT 'checkin_v5' AS table_name, pt, CASE WHEN coalesce(regexp_extract(imei, '^([/0-9a-zA-Z_:-]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(imei, '^([/0-9a-zA-Z_:-]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END AS a, CO4 AS b FROM checkin_v5
    UNION ALL
    SELECT 'checkin_open' AS table_name, pt, CASE WHEN coalesce(regexp_extract(imei, '^([/0-9a-zA-Z_:-]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(imei, '^([/0-9a-zA-Z_:-]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END AS a, imei2 AS b FROM checkin_open
)
SELECT table_name, pt, CAST(count(*) AS BIGINT) AS dual_sim_rows,
    CAST(sum(CASE WHEN a > b THEN 1 ELSE 0 END) AS BIGINT) AS swapped_rows,
    sum(CASE WHEN a > b THEN 1 ELSE 0 END) / count(*) AS swapped_share
FROM rows WHERE a <> '0' AND b IS NOT NULL AND b <> '' AND a <> b
GROUP BY table_name, pt
