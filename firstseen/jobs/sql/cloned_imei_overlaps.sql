WITH checkins AS (
  SELECT feed, id, pt, oem, product, region, operator, imei, CO4 AS other_imei, mid, ip, origin_version, CAST(last_checktime AS DOUBLE) AS seconds FROM checkin_legacy
  UNION ALL
  SELECT 'v5device', id, pt, oem, product, region, operator, imei, CO4, mid, ip, origin_version, last_checktime FROM checkin_v5
  UNION ALL
  SELECT 'v4deviceopen', id, pt, oem, product, region, operator, imei, imei2, mid, ip, origin_version, CAST(last_checktime AS DOUBLE) FROM checkin_open
), uses AS (
  SELECT imei, mid, seconds FROM checkins UNION ALL SELECT other_imei, mid, seconds FROM checkins
), spans AS (
  SELECT imei, mid, CAST(trunc(min(seconds)) AS BIGINT) AS first, CAST(trunc(max(seconds)) AS BIGINT) AS last
  FROM uses WHERE mid IS NOT NULL AND seconds IS NOT NULL AND regexp_matches(imei, '^[/0-9a-zA-Z_:-]+$') AND imei <> '0' GROUP BY imei, mid
), real AS (
  SELECT * FROM spans WHERE imei NOT IN (SELECT imei FROM spans GROUP BY imei HAVING count(*) >= 50)
)
SELECT a.imei, a.mid AS mid_a, b.mid AS mid_b, greatest(a.first, b.first) AS overlap_from, least(a.last, b.last) AS overlap_to
FROM real a JOIN real b ON a.imei = b.imei AND a.mid < b.mid AND a.first <= b.last AND b.first <= a.last
