-- Per day and validated column: rows, rows the rule marks invalid ('0',
-- nulls included; the carrier rule for brands) and the share.
WITH rows AS (
    SELECT pt, imei, ip, mac, sn, province, provinceCode, city, cityCode, resolution, brands, language, sdkversion, imsi FROM checkin_legacy WHERE pt BETWEEN '2024-03-01' AND '2024-03-30'
    UNION ALL
    SELECT pt, imei, ip, mac, sn, province, provinceCode, city, cityCode, resolution, brands, language, sdkversion, imsi FROM checkin_v5 WHERE pt BETWEEN '2024-03-01' AND '2024-03-30'
    UNION ALL
    SELECT pt, imei, ip, mac, sn, province, provinceCode, city, cityCode, resolution, brands, language, sdkversion, imsi FROM checkin_open WHERE pt BETWEEN '2024-03-01' AND '2024-03-30'
),
per_day AS (
    SELECT pt, CAST(count(*) AS BIGINT) AS checked,
        CAST(sum(CASE WHEN CASE WHEN coalesce(regexp_extract(imei, '^([/0-9a-zA-Z_:-]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(imei, '^([/0-9a-zA-Z_:-]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END = '0' THEN 1 ELSE 0 END) AS BIGINT) AS imei,
        CAST(sum(CASE WHEN CASE WHEN coalesce(regexp_extract(ip, '^([0-9]{1,3}(\.[0-9]{1,3}){3})(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(ip, '^([0-9]{1,3}(\.[0-9]{1,3}){3})(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END = '0' THEN 1 ELSE 0 END) AS BIGINT) AS ip,
        CAST(sum(CASE WHEN CASE WHEN coalesce(regexp_extract(mac, '^([0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5})(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(mac, '^([0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5})(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END = '0' THEN 1 ELSE 0 END) AS BIGINT) AS mac,
        CAST(sum(CASE WHEN CASE WHEN coalesce(regexp_extract(sn, '^([A-Za-z0-9]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(sn, '^([A-Za-z0-9]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END = '0' THEN 1 ELSE 0 END) AS BIGINT) AS sn,
        CAST(sum(CASE WHEN CASE WHEN coalesce(regexp_extract(province, '^([\w\x{4e00}-\x{9fa5}\pP\pM\pZ$|+=]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(province, '^([\w\x{4e00}-\x{9fa5}\pP\pM\pZ$|+=]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END = '0' THEN 1 ELSE 0 END) AS BIGINT) AS province,
        CAST(sum(CASE WHEN CASE WHEN coalesce(regexp_extract(provinceCode, '^([\w\x{4e00}-\x{9fa5}\pP\pM\pZ$|+=]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(provinceCode, '^([\w\x{4e00}-\x{9fa5}\pP\pM\pZ$|+=]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END = '0' THEN 1 ELSE 0 END) AS BIGINT) AS provincecode,
        CAST(sum(CASE WHEN CASE WHEN coalesce(regexp_extract(city, '^([\w\x{4e00}-\x{9fa5}\pP\pM\pZ$|+=]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(city, '^([\w\x{4e00}-\x{9fa5}\pP\pM\pZ$|+=]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END = '0' THEN 1 ELSE 0 END) AS BIGINT) AS city,
        CAST(sum(CASE WHEN CASE WHEN coalesce(regexp_extract(cityCode, '^([\w\x{4e00}-\x{9fa5}\pP\pM\pZ$|+=]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(cityCode, '^([\w\x{4e00}-\x{9fa5}\pP\pM\pZ$|+=]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END = '0' THEN 1 ELSE 0 END) AS BIGINT) AS citycode,
        CAST(sum(CASE WHEN CASE WHEN coalesce(regexp_extract(language, '^([A-Za-z]{2}_[A-Za-z]{2})(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(language, '^([A-Za-z]{2}_[A-Za-z]{2})(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END = '0' THEN 1 ELSE 0 END) AS BIGINT) AS language,
        CAST(sum(CASE WHEN CASE WHEN coalesce(regexp_extract(sdkversion, '^([0-9]{1,2})(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(sdkversion, '^([0-9]{1,2})(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END = '0' THEN 1 ELSE 0 END) AS BIGINT) AS sdkversion,
        CAST(sum(CASE WHEN CASE WHEN coalesce(regexp_extract(imsi, '^([0-9]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(imsi, '^([0-9]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END = '0' THEN 1 ELSE 0 END) AS BIGINT) AS imsi,
        CAST(sum(CASE WHEN CASE WHEN coalesce(regexp_extract(resolution, '([0-9]{3,4}#[0-9]{3,4})', 1), '') = '' THEN '0' ELSE regexp_extract(resolution, '([0-9]{3,4}#[0-9]{3,4})', 1) END = '0' THEN 1 ELSE 0 END) AS BIGINT) AS resolution,
        CAST(sum(CASE WHEN CASE WHEN coalesce(regexp_extract((CASE WHEN brands IS NULL THEN '0' WHEN regexp_matches(brands, '中国电信|中国移动|中国联通|未知|蜗牛移动|优友|京东通信|红豆电信|中麦通信|迪加通信|阿里通信') THEN CASE regexp_extract(brands, '(中国电信|中国移动|中国联通|未知|蜗牛移动|优友|京东通信|红豆电信|中麦通信|迪加通信|阿里通信)', 1) WHEN '中国电信' THEN '46005' WHEN '中国移动' THEN '46007' WHEN '中国联通' THEN '46001' WHEN '未知' THEN 'unknown' WHEN '蜗牛移动' THEN '0' WHEN '优友' THEN '0' WHEN '京东通信' THEN '0' WHEN '红豆电信' THEN '0' WHEN '中麦通信' THEN '0' WHEN '迪加通信' THEN '0' WHEN '阿里通信' THEN '0' END WHEN length(regexp_extract(brands, '^([0-9]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1)) > 7 THEN substr(regexp_extract(brands, '^([0-9]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), 1, 5) ELSE brands END), '^([\w+.-]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract((CASE WHEN brands IS NULL THEN '0' WHEN regexp_matches(brands, '中国电信|中国移动|中国联通|未知|蜗牛移动|优友|京东通信|红豆电信|中麦通信|迪加通信|阿里通信') THEN CASE regexp_extract(brands, '(中国电信|中国移动|中国联通|未知|蜗牛移动|优友|京东通信|红豆电信|中麦通信|迪加通信|阿里通信)', 1) WHEN '中国电信' THEN '46005' WHEN '中国移动' THEN '46007' WHEN '中国联通' THEN '46001' WHEN '未知' THEN 'unknown' WHEN '蜗牛移动' THEN '0' WHEN '优友' THEN '0' WHEN '京东通信' THEN '0' WHEN '红豆电信' THEN '0' WHEN '中麦通信' THEN '0' WHEN '迪加通信' THEN '0' WHEN '阿里通信' THEN '0' END WHEN length(regexp_extract(brands, '^([0-9]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1)) > 7 THEN substr(regexp_extract(brands, '^([0-9]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), 1, 5) ELSE brands END), '^([\w+.-]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END = '0' THEN 1 ELSE 0 END) AS BIGINT) AS brands
    FROM rows GROUP BY pt
)
SELECT pt, column_name, checked, invalid, invalid / checked AS invalid_share
FROM per_day UNPIVOT (invalid FOR column_name IN (imei, ip, mac, sn, province, provincecode, city, citycode, resolution, brands, language, sdkversion, imsi))
