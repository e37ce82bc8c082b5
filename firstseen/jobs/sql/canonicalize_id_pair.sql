-- The cleaned IMEI and the other IMEI ordered as text: lesser first; a null
-- other IMEI gives the cleaned IMEI in both columns.
SELECT DISTINCT id,
    CASE WHEN b IS NULL OR a <= b THEN a ELSE b END AS imei,
    CASE WHEN b IS NULL OR a >= b THEN a ELSE b END AS imei2
FROM (SELECT id, CASE WHEN coalesce(regexp_extract(imei, '^([/0-9a-zA-Z_:-]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(imei, '^([/0-9a-zA-Z_:-]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END AS a, CO4 AS b FROM checkin_v5)
