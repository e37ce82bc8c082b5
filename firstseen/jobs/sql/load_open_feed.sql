-- 2024-03-15 third-party check-ins in the decoded layout.
SELECT pt, oem, product, region, operator, imei, mid, ip, mac, sn, resolution, brands, language,
    sdkversion, imsi, province, provinceCode, city, cityCode, origin_version, RELEASE, appversion,
    platform, deviceType, data_version, secondOperator, APNType, networkType, devicesinfoExt,
    maingid, secondgid, sim1_spn, sim2_spn, sim2_imsi, imei2, esn, gcmid, CO7, CO8, CO9,
    plat AS sim1_carrier, CO10 AS rebootSign, CO11 AS selfSign, CO12 AS rebootAppVersion, up_time,
    last_checktime, istest_device, is_push, strftime(push_time, '%Y-%m-%d %H:%M:%S') AS push_time,
    continent_en, continent_zh, country_en, country_zh, province_en, province_zh,
    ctiy_en AS city_en, city_zh, country_type, channel
FROM checkin_open WHERE pt = '2024-03-15'
