-- 2024-03-15 legacy check-ins with the reboot slots named as in generation 5.
SELECT id, feed, pt, oem, product, region, operator, imei, mid, ip, mac, sn, resolution, brands,
    language, sdkversion, imsi, province, provinceCode, city, cityCode, origin_version, RELEASE,
    appversion, platform, deviceType, data_version, plat, secondOperator, APNType, networkType,
    devicesinfoExt, maingid, secondgid, CO1, CO2, CO3, CO4, CO5, CO6, CO7, CO8, CO9,
    CO10 AS rebootSign, CO11 AS selfSign, CO12 AS rebootAppVersion, up_time, last_checktime,
    istest_device, is_push, push_time
FROM checkin_legacy WHERE pt = '2024-03-15'
