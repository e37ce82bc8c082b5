-- Devices first seen on 2024-03-15 per project, by IMEI key and by MID,
-- against history before that day. Check-ins of generations 3, 4 and 5 count
-- only when (imei, mid, ip) matches a region row of their generation; the
-- third-party feed always counts. The IMEI is cleaned by its rule (Java `$`
-- also matches before one final line break), the pair is ordered as text and
-- the greater IMEI identifies the device. Keys with a null part never match
-- history.
WITH reg AS (
    SELECT DISTINCT feed, imei, ip, mid FROM device_regions WHERE pt = '2024-03-15'
),
rows AS (
    SELECT l.oem, l.product, l.region, l.operator, l.imei, l.CO4 AS imei2, l.mid
    FROM checkin_legacy l
    JOIN reg r ON r.feed = CASE WHEN l.feed = 'v3device' THEN 'v3region' ELSE 'v4region' END
        AND r.imei = l.imei AND r.mid = l.mid AND r.ip = l.ip
    WHERE l.pt = '2024-03-15'
      AND l.feed IN ('v3device', 'v4device', 'oldv4device', 'v4deviceInfo_pad', 'v4deviceInfoother')
    UNION ALL
    SELECT v.oem, v.product, v.region, v.operator, v.imei, v.CO4, v.mid
    FROM checkin_v5 v
    JOIN reg r ON r.feed = 'v5region' AND r.imei = v.imei AND r.mid = v.mid AND r.ip = v.ip
    WHERE v.pt = '2024-03-15'
    UNION ALL
    SELECT o.oem, o.product, o.region, o.operator, o.imei, o.imei2, o.mid
    FROM checkin_open o
    WHERE o.pt = '2024-03-15'
),
cleaned AS (
    SELECT oem, product, region, operator, mid, imei2,
        CASE WHEN coalesce(regexp_extract(imei, '^([/0-9a-zA-Z_:-]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = ''
             THEN '0'
             ELSE regexp_extract(imei, '^([/0-9a-zA-Z_:-]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1)
        END AS imei
    FROM rows
),
imei_keys AS (
    SELECT DISTINCT oem, product, region, operator,
        CASE WHEN imei2 IS NULL THEN imei WHEN imei >= imei2 THEN imei ELSE imei2 END AS k
    FROM cleaned
),
new_imei AS (
    SELECT oem, product, region, operator, count(*) AS n FROM imei_keys c
    WHERE NOT EXISTS (
        SELECT 1 FROM imei_history h
        WHERE h.pt < '2024-03-15' AND h.oem = c.oem AND h.product = c.product
          AND h.region = c.region AND h.operator = c.operator AND h.imei2 = c.k)
    GROUP BY ALL
),
mid_keys AS (
    SELECT DISTINCT oem, product, region, operator, mid FROM cleaned
),
new_mid AS (
    SELECT oem, product, region, operator, count(mid) AS n FROM mid_keys c
    WHERE NOT EXISTS (
        SELECT 1 FROM mid_history h
        WHERE h.pt < '2024-03-15' AND h.oem = c.oem AND h.product = c.product
          AND h.region = c.region AND h.operator = c.operator AND h.mid = c.mid)
    GROUP BY ALL
),
projects AS (
    SELECT oem, product, region, operator FROM new_imei
    UNION
    SELECT oem, product, region, operator FROM new_mid
)
SELECT '2024-03-15' AS pt, p.oem, p.product, p.region, p.operator,
    coalesce(p.oem, 'null') || '_' || coalesce(p.product, 'null') || '_'
        || coalesce(p.region, 'null') || '_' || coalesce(p.operator, 'null') AS project_code,
    CAST(coalesce(i.n, 0) AS BIGINT) AS new_imei,
    CAST(coalesce(m.n, 0) AS BIGINT) AS new_mid
FROM projects p
LEFT JOIN new_imei i ON i.oem IS NOT DISTINCT FROM p.oem AND i.product IS NOT DISTINCT FROM p.product
    AND i.region IS NOT DISTINCT FROM p.region AND i.operator IS NOT DISTINCT FROM p.operator
LEFT JOIN new_mid m ON m.oem IS NOT DISTINCT FROM p.oem AND m.product IS NOT DISTINCT FROM p.product
    AND m.region IS NOT DISTINCT FROM p.region AND m.operator IS NOT DISTINCT FROM p.operator
