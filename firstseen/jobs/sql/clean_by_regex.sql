-- Validation rules per distinct generation-5 check-in: a value keeps its first
-- match of its pattern, else '0' (null gives '0'). Anchored rules also accept
-- one final line break outside the match, as Java's `$` does.
SELECT DISTINCT id,
    CASE WHEN coalesce(regexp_extract(imei, '^([/0-9a-zA-Z_:-]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(imei, '^([/0-9a-zA-Z_:-]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END AS imei,
    CASE WHEN coalesce(regexp_extract(ip, '^([0-9]{1,3}(\.[0-9]{1,3}){3})(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(ip, '^([0-9]{1,3}(\.[0-9]{1,3}){3})(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END AS ip,
    CASE WHEN coalesce(regexp_extract(mac, '^([0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5})(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(mac, '^([0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5})(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END AS mac,
    CASE WHEN coalesce(regexp_extract(sn, '^([A-Za-z0-9]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(sn, '^([A-Za-z0-9]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END AS sn,
    CASE WHEN coalesce(regexp_extract(province, '^([\w\x{4e00}-\x{9fa5}\pP\pM\pZ$|+=]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(province, '^([\w\x{4e00}-\x{9fa5}\pP\pM\pZ$|+=]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END AS province,
    CASE WHEN coalesce(regexp_extract(provinceCode, '^([\w\x{4e00}-\x{9fa5}\pP\pM\pZ$|+=]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(provinceCode, '^([\w\x{4e00}-\x{9fa5}\pP\pM\pZ$|+=]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END AS provinceCode,
    CASE WHEN coalesce(regexp_extract(city, '^([\w\x{4e00}-\x{9fa5}\pP\pM\pZ$|+=]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(city, '^([\w\x{4e00}-\x{9fa5}\pP\pM\pZ$|+=]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END AS city,
    CASE WHEN coalesce(regexp_extract(cityCode, '^([\w\x{4e00}-\x{9fa5}\pP\pM\pZ$|+=]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(cityCode, '^([\w\x{4e00}-\x{9fa5}\pP\pM\pZ$|+=]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END AS cityCode,
    CASE WHEN coalesce(regexp_extract(resolution, '([0-9]{3,4}#[0-9]{3,4})', 1), '') = '' THEN '0' ELSE regexp_extract(resolution, '([0-9]{3,4}#[0-9]{3,4})', 1) END AS resolution,
    CASE WHEN coalesce(regexp_extract(language, '^([A-Za-z]{2}_[A-Za-z]{2})(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(language, '^([A-Za-z]{2}_[A-Za-z]{2})(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END AS language,
    CASE WHEN coalesce(regexp_extract(sdkversion, '^([0-9]{1,2})(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(sdkversion, '^([0-9]{1,2})(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END AS sdkversion,
    CASE WHEN coalesce(regexp_extract(imsi, '^([0-9]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(imsi, '^([0-9]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END AS imsi
FROM checkin_v5
