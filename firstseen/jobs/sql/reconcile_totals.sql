-- Per day of 2024-03-01..2024-03-30: devices first seen by IMEI (backfill
-- semantics: a key is new on its first day in the range unless history before
-- the range holds it; a key with a null part is new on every day it appears),
-- against the baseline summary's daily total.
WITH reg AS (
    SELECT DISTINCT feed, pt, imei, ip, mid FROM device_regions
    WHERE pt BETWEEN '2024-03-01' AND '2024-03-30'
),
rows AS (
    SELECT l.pt, l.oem, l.product, l.region, l.operator, l.imei, l.CO4 AS imei2
    FROM checkin_legacy l
    JOIN reg r ON r.pt = l.pt AND r.feed = CASE WHEN l.feed = 'v3device' THEN 'v3region' ELSE 'v4region' END
        AND r.imei = l.imei AND r.mid = l.mid AND r.ip = l.ip
    WHERE l.pt BETWEEN '2024-03-01' AND '2024-03-30'
      AND l.feed IN ('v3device', 'v4device', 'oldv4device', 'v4deviceInfo_pad', 'v4deviceInfoother')
    UNION ALL
    SELECT v.pt, v.oem, v.product, v.region, v.operator, v.imei, v.CO4
    FROM checkin_v5 v
    JOIN reg r ON r.pt = v.pt AND r.feed = 'v5region' AND r.imei = v.imei AND r.mid = v.mid AND r.ip = v.ip
    WHERE v.pt BETWEEN '2024-03-01' AND '2024-03-30'
    UNION ALL
    SELECT o.pt, o.oem, o.product, o.region, o.operator, o.imei, o.imei2
    FROM checkin_open o WHERE o.pt BETWEEN '2024-03-01' AND '2024-03-30'
),
cleaned AS (
    SELECT pt, oem, product, region, operator, imei2,
        CASE WHEN coalesce(regexp_extract(imei, '^([/0-9a-zA-Z_:-]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = ''
             THEN '0'
             ELSE regexp_extract(imei, '^([/0-9a-zA-Z_:-]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1)
        END AS imei
    FROM rows
),
keys AS (
    SELECT DISTINCT pt, oem, product, region, operator,
        CASE WHEN imei2 IS NULL THEN imei WHEN imei >= imei2 THEN imei ELSE imei2 END AS k
    FROM cleaned
),
complete_new AS (
    SELECT min(pt) AS pt, oem, product, region, operator, k FROM keys c
    WHERE oem IS NOT NULL AND product IS NOT NULL AND region IS NOT NULL AND operator IS NOT NULL
      AND k IS NOT NULL
      AND NOT EXISTS (
        SELECT 1 FROM imei_history h
        WHERE h.pt < '2024-03-01' AND h.oem = c.oem AND h.product = c.product
          AND h.region = c.region AND h.operator = c.operator AND h.imei2 = c.k)
    GROUP BY oem, product, region, operator, k
),
partial_new AS (
    SELECT pt, oem, product, region, operator, k FROM keys
    WHERE oem IS NULL OR product IS NULL OR region IS NULL OR operator IS NULL OR k IS NULL
),
new_totals AS (
    SELECT pt, count(*) AS n FROM (SELECT * FROM complete_new UNION ALL SELECT * FROM partial_new)
    WHERE k IS NOT NULL GROUP BY pt
),
base AS (
    SELECT pt, sum(imei_sum) AS n FROM baseline_summary
    WHERE pt BETWEEN '2024-03-01' AND '2024-03-30' GROUP BY pt
),
days AS (
    SELECT strftime(d, '%Y-%m-%d') AS pt
    FROM range(DATE '2024-03-01', DATE '2024-03-31', INTERVAL 1 DAY) t(d)
)
SELECT days.pt, CAST(nt.n AS BIGINT) AS new_total, CAST(b.n AS BIGINT) AS baseline_total,
    CAST(nt.n - b.n AS BIGINT) AS diff,
    CAST(nt.n - b.n AS DOUBLE) / nullif(CAST(b.n AS DOUBLE), 0) AS diff_ratio,
    nt.n - b.n <= 800 AS within_tolerance
FROM days
LEFT JOIN new_totals nt ON nt.pt = days.pt
LEFT JOIN base b ON b.pt = days.pt
