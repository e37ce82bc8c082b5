WITH located AS (
  SELECT c.oem, c.product, c.region, c.operator, c.mid, r.country_en
  FROM (
    SELECT oem, product, region, operator, mid, pt, imei, ip, CASE feed WHEN 'v3device' THEN 'v3region' ELSE 'v4region' END AS own FROM checkin_legacy
    UNION ALL
    SELECT oem, product, region, operator, mid, pt, imei, ip, 'v5region' FROM checkin_v5
  ) c JOIN device_regions r ON r.feed = c.own AND r.pt = c.pt AND r.imei = c.imei AND r.mid = c.mid AND r.ip = c.ip
  UNION ALL
  SELECT oem, product, region, operator, mid, country_en FROM checkin_open
), places AS (
  SELECT DISTINCT * FROM located
  WHERE region IS NOT NULL AND mid IS NOT NULL AND country_en NOT IN ('', 'unknown')
), homes AS (
  SELECT region, country_en AS home_country FROM places GROUP BY region, country_en
  QUALIFY row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, country_en) = 1
), devices AS (
  SELECT oem, product, region, operator, mid, home_country, list(country_en) AS countries
  FROM places JOIN homes USING (region) GROUP BY ALL
), totals AS (
  SELECT oem, product, region, count(*) AS total FROM devices GROUP BY ALL
), abroad AS (
  SELECT oem, product, region, unnest(countries) AS country_en, home_country
  FROM devices WHERE NOT list_contains(countries, home_country)
)
SELECT a.oem, a.product, a.region, a.country_en, a.home_country, count(*) AS devices, count(*) / any_value(t.total) AS share
FROM abroad a JOIN totals t
  ON t.oem IS NOT DISTINCT FROM a.oem AND t.product IS NOT DISTINCT FROM a.product AND t.region = a.region
GROUP BY a.oem, a.product, a.region, a.country_en, a.home_country
