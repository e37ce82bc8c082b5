-- Region rows left-joined to every city row on the Chinese city name.
SELECT r.id, r.city_zh, r.ctiy_en, c.city_en
FROM device_regions r LEFT JOIN city_names c ON c.city_zh = r.city_zh
