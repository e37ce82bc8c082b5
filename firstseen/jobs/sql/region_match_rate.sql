-- Per day and generation: check-ins and those whose raw (imei, mid, ip) is a
-- region key of the same generation and day.
WITH c AS (
    SELECT pt, CASE WHEN feed = 'v3device' THEN 3 ELSE 4 END AS generation, imei, mid, ip
    FROM checkin_legacy
    WHERE pt BETWEEN '2024-03-01' AND '2024-03-30'
      AND feed IN ('v3device', 'v4device', 'oldv4device', 'v4deviceInfo_pad', 'v4deviceInfoother')
    UNION ALL
    SELECT pt, 5, imei, mid, ip FROM checkin_v5 WHERE pt BETWEEN '2024-03-01' AND '2024-03-30'
),
r AS (
    SELECT DISTINCT pt, CASE feed WHEN 'v3region' THEN 3 WHEN 'v4region' THEN 4 ELSE 5 END AS generation,
        imei, mid, ip
    FROM device_regions WHERE imei IS NOT NULL AND mid IS NOT NULL AND ip IS NOT NULL
),
m AS (
    SELECT c.pt, c.generation, r.pt IS NOT NULL AS hit
    FROM c LEFT JOIN r ON r.pt = c.pt AND r.generation = c.generation
        AND r.imei = c.imei AND r.mid = c.mid AND r.ip = c.ip
)
SELECT pt, CAST(generation AS INTEGER) AS generation, CAST(count(*) AS BIGINT) AS checkins,
    CAST(sum(CASE WHEN hit THEN 1 ELSE 0 END) AS BIGINT) AS matched,
    CAST(count(*) - sum(CASE WHEN hit THEN 1 ELSE 0 END) AS BIGINT) AS unmatched,
    sum(CASE WHEN hit THEN 1 ELSE 0 END) / count(*) AS match_rate
FROM m GROUP BY pt, generation
