WITH seen AS (
  SELECT DISTINCT feed, id, pt, imei, mid, ip, CASE feed WHEN 'v3device' THEN 'v3region' ELSE 'v4region' END AS region_feed FROM checkin_legacy
  UNION ALL
  SELECT DISTINCT 'v5device', id, pt, imei, mid, ip, 'v5region' FROM checkin_v5
), lost AS (
  SELECT * FROM seen s WHERE NOT EXISTS (
    SELECT 1 FROM device_regions r
    WHERE r.feed = s.region_feed AND r.pt = s.pt AND r.imei = s.imei AND r.mid = s.mid AND r.ip = s.ip)
), ranked AS (
  SELECT l.feed, l.id, l.pt, l.mid, r.pt AS region_pt, r.continent_en, r.continent_zh, r.country_en, r.country_zh,
    r.province_en, r.province_zh, r.ctiy_en AS city_en, r.city_zh, r.country_type,
    row_number() OVER (PARTITION BY l.feed, l.id ORDER BY r.pt DESC NULLS LAST, r.id DESC) AS place
  FROM lost l LEFT JOIN device_regions r ON r.mid = l.mid AND r.pt <= l.pt AND l.mid NOT IN ('', '0')
)
SELECT * EXCLUDE (place) FROM ranked WHERE place = 1
