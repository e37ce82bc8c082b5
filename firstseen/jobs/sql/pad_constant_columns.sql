-- One row per 2024-03-15 generation-5 check-in id with the 37 fillers, all '0'.
SELECT DISTINCT id, '0' AS project_code, '0' AS md5_code, '0' AS seq_row, '0' AS import_time,
    '0' AS col5, '0' AS last_ip, '0' AS last_mac, '0' AS last_sn, '0' AS last_sim,
    '0' AS last_time, '0' AS last_resolution, '0' AS last_brands, '0' AS last_release,
    '0' AS last_language, '0' AS last_app_version, '0' AS last_sdk_version, '0' AS last_imsi,
    '0' AS last_operator_name, '0' AS last_main_gid, '0' AS last_second_gid,
    '0' AS last_second_operator, '0' AS last_imei2, '0' AS last_sim2_mac,
    '0' AS last_sim2_carrier, '0' AS last_esn, '0' AS last_current_spn, '0' AS last_minor_spn,
    '0' AS last_minor_imsi, '0' AS last_continent_en, '0' AS last_continent_zh,
    '0' AS last_country_en, '0' AS last_country_zh, '0' AS last_province_en,
    '0' AS last_province_zh, '0' AS last_ctiy_en, '0' AS last_city_zh, '0' AS last_country_type
FROM checkin_v5 WHERE pt = '2024-03-15'
