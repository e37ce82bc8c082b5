-- SIM-1 network field per distinct generation-5 check-in: the leftmost known
-- carrier name gives its code, else a digits-only value longer than 7 keeps
-- its first 5 digits; the result must then pass the network-code rule.
SELECT DISTINCT id, CASE WHEN coalesce(regexp_extract(code, '^([\w+.-]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), '') = '' THEN '0' ELSE regexp_extract(code, '^([\w+.-]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1) END AS brands
FROM (
    SELECT id, CASE WHEN brands IS NULL THEN '0'
             WHEN regexp_matches(brands, '中国电信|中国移动|中国联通|未知|蜗牛移动|优友|京东通信|红豆电信|中麦通信|迪加通信|阿里通信') THEN
               CASE regexp_extract(brands, '(中国电信|中国移动|中国联通|未知|蜗牛移动|优友|京东通信|红豆电信|中麦通信|迪加通信|阿里通信)', 1)
                 WHEN '中国电信' THEN '46005'
                 WHEN '中国移动' THEN '46007'
                 WHEN '中国联通' THEN '46001'
                 WHEN '未知' THEN 'unknown'
                 WHEN '蜗牛移动' THEN '0'
                 WHEN '优友' THEN '0'
                 WHEN '京东通信' THEN '0'
                 WHEN '红豆电信' THEN '0'
                 WHEN '中麦通信' THEN '0'
                 WHEN '迪加通信' THEN '0'
                 WHEN '阿里通信' THEN '0'
               END
             WHEN length(regexp_extract(brands, '^([0-9]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1)) > 7 THEN substr(regexp_extract(brands, '^([0-9]+)(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1), 1, 5)
             ELSE brands END AS code
    FROM checkin_v5
)
