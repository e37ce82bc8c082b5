-- 2024-03-15 generation-5 check-ins with spare slots named and no row id.
SELECT pt, oem, product, region, operator, imei, mid, ip, mac, sn, resolution, brands, language,
    sdkversion, imsi, province, provinceCode, city, cityCode, origin_version, RELEASE, appversion,
    platform, deviceType, data_version, plat AS sim1_carrier, secondOperator, APNType, networkType,
    devicesinfoExt, maingid, secondgid, CO1 AS sim1_spn, CO2 AS sim2_spn, CO3 AS sim2_imsi,
    CO4 AS imei2, CO5 AS esn, CO6 AS gcmid, CO7, CO8, CO9, rebootSign, selfSign, rebootAppVersion,
    up_time, last_checktime, istest_device, is_push, push_time, esim_state
FROM checkin_v5 WHERE pt = '2024-03-15'
