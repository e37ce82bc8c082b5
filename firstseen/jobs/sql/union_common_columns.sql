-- 2024-03-15 generation-5 and third-party check-ins stacked on the columns
-- both carry; uptime and check time as doubles, push time as text.
SELECT id, pt, oem, product, region, operator, imei, mid, ip, mac, sn, resolution, brands, language,
    sdkversion, imsi, province, provinceCode, city, cityCode, origin_version, RELEASE, appversion,
    platform, deviceType, data_version, plat, secondOperator, APNType, networkType, devicesinfoExt,
    maingid, secondgid, CO7, CO8, CO9, up_time, last_checktime, istest_device, is_push, push_time
FROM checkin_v5 WHERE pt = '2024-03-15'
UNION ALL
SELECT id, pt, oem, product, region, operator, imei, mid, ip, mac, sn, resolution, brands, language,
    sdkversion, imsi, province, provinceCode, city, cityCode, origin_version, RELEASE, appversion,
    platform, deviceType, data_version, plat, secondOperator, APNType, networkType, devicesinfoExt,
    maingid, secondgid, CO7, CO8, CO9, CAST(up_time AS DOUBLE), CAST(last_checktime AS DOUBLE),
    istest_device, is_push, strftime(push_time, '%Y-%m-%d %H:%M:%S')
FROM checkin_open WHERE pt = '2024-03-15'
