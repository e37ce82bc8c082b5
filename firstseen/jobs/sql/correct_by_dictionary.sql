-- English province and city names from the lookups (null keys and names
-- ignored, greatest name per key), else the row's own value.
WITH p AS (
    SELECT province_zh AS k, max(province_en) AS v FROM province_names
    WHERE province_zh IS NOT NULL AND province_en IS NOT NULL GROUP BY 1
),
c AS (
    SELECT city_zh AS k, max(city_en) AS v FROM city_names
    WHERE city_zh IS NOT NULL AND city_en IS NOT NULL GROUP BY 1
)
SELECT r.id, r.province_zh, coalesce(p.v, r.province_en) AS province_en,
    r.city_zh, coalesce(c.v, r.ctiy_en) AS city_en
FROM device_regions r
LEFT JOIN p ON p.k = r.province_zh
LEFT JOIN c ON c.k = r.city_zh
