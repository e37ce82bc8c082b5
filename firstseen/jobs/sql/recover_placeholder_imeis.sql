WITH checkins AS (
  SELECT feed, id, pt, oem, product, region, operator, imei, CO4 AS other_imei, mid, ip, origin_version, CAST(last_checktime AS DOUBLE) AS seconds FROM checkin_legacy
  UNION ALL
  SELECT 'v5device', id, pt, oem, product, region, operator, imei, CO4, mid, ip, origin_version, last_checktime FROM checkin_v5
  UNION ALL
  SELECT 'v4deviceopen', id, pt, oem, product, region, operator, imei, imei2, mid, ip, origin_version, CAST(last_checktime AS DOUBLE) FROM checkin_open
), uses AS (
  SELECT feed, id, mid, imei FROM checkins UNION ALL SELECT feed, id, mid, other_imei FROM checkins
), valid AS (
  SELECT * FROM uses WHERE regexp_matches(imei, '^[/0-9a-zA-Z_:-]+$') AND imei <> '0'
), real AS (
  SELECT * FROM valid WHERE imei NOT IN (SELECT imei FROM valid GROUP BY imei HAVING count(DISTINCT mid) >= 50)
), own AS (
  SELECT mid, max(imei) AS imei2 FROM real WHERE mid IS NOT NULL GROUP BY mid
)
SELECT DISTINCT c.feed, c.id, c.pt, c.mid, own.imei2 FROM checkins c LEFT JOIN own ON own.mid = c.mid
WHERE NOT EXISTS (SELECT 1 FROM real r WHERE r.feed = c.feed AND r.id = c.id)
