WITH checkins AS (
  SELECT feed, id, pt, oem, product, region, operator, imei, CO4 AS other_imei, mid, ip, origin_version, CAST(last_checktime AS DOUBLE) AS seconds FROM checkin_legacy
  UNION ALL
  SELECT 'v5device', id, pt, oem, product, region, operator, imei, CO4, mid, ip, origin_version, last_checktime FROM checkin_v5
  UNION ALL
  SELECT 'v4deviceopen', id, pt, oem, product, region, operator, imei, imei2, mid, ip, origin_version, CAST(last_checktime AS DOUBLE) FROM checkin_open
), days AS (
  SELECT DISTINCT oem, product, region, operator, mid, CAST(pt AS DATE) AS day FROM checkins WHERE mid IS NOT NULL
), marked AS (
  SELECT *, coalesce(day - lag(day) OVER device > 7, true) AS starts FROM days
  WINDOW device AS (PARTITION BY oem, product, region, operator, mid ORDER BY day)
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY oem, product, region, operator, mid ORDER BY day) AS period FROM marked
)
SELECT oem, product, region, operator, mid, CAST(min(day) AS VARCHAR) AS first_day, CAST(max(day) AS VARCHAR) AS last_day, count(*) AS active_days
FROM numbered GROUP BY oem, product, region, operator, mid, period
