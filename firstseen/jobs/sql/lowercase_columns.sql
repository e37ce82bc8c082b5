-- Decoded 2024-03-15 generation-5 check-ins with the 14 mixed-case names lower-cased.
SELECT pt, oem, product, region, operator, imei, mid, ip, mac, sn, resolution, brands, language,
    sdkversion, imsi, province, provinceCode AS provincecode, city, cityCode AS citycode,
    origin_version, RELEASE AS release, appversion, platform, deviceType AS devicetype, data_version,
    plat AS sim1_carrier, secondOperator AS secondoperator, APNType AS apntype,
    networkType AS networktype, devicesinfoExt AS devicesinfoext, maingid, secondgid,
    CO1 AS sim1_spn, CO2 AS sim2_spn, CO3 AS sim2_imsi, CO4 AS imei2, CO5 AS esn, CO6 AS gcmid,
    CO7 AS co7, CO8 AS co8, CO9 AS co9, rebootSign AS rebootsign, selfSign AS selfsign,
    rebootAppVersion AS rebootappversion, up_time, last_checktime, istest_device, is_push,
    push_time, esim_state
FROM checkin_v5 WHERE pt = '2024-03-15'
