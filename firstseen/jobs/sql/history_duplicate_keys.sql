-- Keys that a history records on two or more rows.
SELECT 'imei' AS kind, oem, product, region, operator, imei2 AS device_id, CAST(count(*) AS BIGINT) AS rows,
    min(pt) AS first_pt, max(pt) AS last_pt
FROM imei_history GROUP BY oem, product, region, operator, imei2 HAVING count(*) >= 2
UNION ALL
SELECT 'mid', oem, product, region, operator, mid, CAST(count(*) AS BIGINT), min(pt), max(pt)
FROM mid_history GROUP BY oem, product, region, operator, mid HAVING count(*) >= 2
