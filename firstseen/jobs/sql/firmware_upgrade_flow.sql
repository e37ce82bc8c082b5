WITH checkins AS (
  SELECT feed, id, pt, oem, product, region, operator, imei, CO4 AS other_imei, mid, ip, origin_version, CAST(last_checktime AS DOUBLE) AS seconds FROM checkin_legacy
  UNION ALL
  SELECT 'v5device', id, pt, oem, product, region, operator, imei, CO4, mid, ip, origin_version, last_checktime FROM checkin_v5
  UNION ALL
  SELECT 'v4deviceopen', id, pt, oem, product, region, operator, imei, imei2, mid, ip, origin_version, CAST(last_checktime AS DOUBLE) FROM checkin_open
), steps AS (
  SELECT oem, product, region, operator, mid, origin_version AS to_version,
    lag(origin_version) OVER (PARTITION BY oem, product, region, operator, mid ORDER BY seconds, origin_version) AS from_version
  FROM checkins WHERE mid IS NOT NULL AND origin_version IS NOT NULL AND seconds IS NOT NULL
)
SELECT oem, product, from_version, to_version, count(*) AS changes, count(DISTINCT (region, operator, mid)) AS devices
FROM steps WHERE from_version <> to_version GROUP BY ALL
