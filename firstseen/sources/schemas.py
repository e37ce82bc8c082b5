"""Declared schemas of the input tables.

Feeds are read with these schemas, never with inference: a drifted file then
fails loudly instead of silently changing a type, and the day column `pt`
stays text even where a directory layout would make Spark infer a date.
"""

from __future__ import annotations

PROJECT_DDL = "oem string, product string, region string, operator string"

# Columns every device feed carries, in delivery order, before the spare slots.
DEVICE_CORE_DDL = (
    f"{PROJECT_DDL}, imei string, mid string, ip string, mac string, sn string, "
    "resolution string, brands string, language string, sdkversion string, imsi string, "
    "province string, provinceCode string, city string, cityCode string, "
    "origin_version string, RELEASE string, appversion string, platform string, "
    "deviceType string, data_version string"
)
NETWORK_DDL = (
    "secondOperator string, APNType string, networkType string, devicesinfoExt string, "
    "maingid string, secondgid string"
)
SLOTS_DDL = "CO1 string, CO2 string, CO3 string, CO4 string, CO5 string, CO6 string"
PASS_SLOTS_DDL = "CO7 string, CO8 string, CO9 string"
GEOGRAPHY_RAW_DDL = (
    "continent_en string, continent_zh string, country_en string, country_zh string, "
    "province_en string, province_zh string, ctiy_en string, city_zh string, "
    "country_type string"
)

# Generations 3 and 4: every feed of a day, `feed` naming the file it came in.
CHECKIN_LEGACY = (
    f"id bigint, feed string, pt string, {DEVICE_CORE_DDL}, plat string, {NETWORK_DDL}, "
    f"{SLOTS_DDL}, {PASS_SLOTS_DDL}, CO10 string, CO11 string, CO12 string, "
    "up_time string, last_checktime bigint, istest_device string, is_push string, "
    "push_time string"
)

# Generation 5: reboot fields are native columns.
CHECKIN_V5 = (
    f"id bigint, pt string, {DEVICE_CORE_DDL}, plat string, {NETWORK_DDL}, {SLOTS_DDL}, "
    f"{PASS_SLOTS_DDL}, rebootSign string, selfSign string, rebootAppVersion string, "
    "up_time double, last_checktime double, istest_device int, is_push int, "
    "push_time string, esim_state string"
)

# Third-party feed: slots already named, geography attached.
CHECKIN_OPEN = (
    f"id bigint, pt string, {DEVICE_CORE_DDL}, {NETWORK_DDL}, sim1_spn string, "
    "sim2_spn string, sim2_imsi string, imei2 string, esn string, gcmid string, "
    f"{PASS_SLOTS_DDL}, plat string, CO10 string, CO11 string, CO12 string, "
    "up_time bigint, last_checktime bigint, istest_device int, is_push int, "
    f"push_time timestamp_ntz, {GEOGRAPHY_RAW_DDL}, COL2 string, COL3 string, "
    "COL4 string, COL5 string, channel string"
)

DEVICE_REGIONS = (
    "id bigint, feed string, pt string, imei string, ip string, mid string, "
    f"{GEOGRAPHY_RAW_DDL}, push_time string, COL2 string, COL3 string, COL4 string, "
    "COL5 string"
)

PROVINCE_NAMES = "province_zh string, province_en string"
CITY_NAMES = "city_zh string, city_en string"
CARRIER_NAMES = "mcc_mac string, operator_en string"

IMEI_HISTORY = f"{PROJECT_DDL}, imei string, imei2 string, pt string"
MID_HISTORY = f"{PROJECT_DDL}, mid string, pt string"

SUMMARY_DIMENSIONS_DDL = (
    f"{PROJECT_DDL}, origin_version string, resolution string, brands string, "
    "release string, language string, app_version string, sdk_version string, "
    "operator_name string, phone_platform string, device_type string, "
    f"{GEOGRAPHY_RAW_DDL}, data_version string"
)
DAILY_SUMMARY = f"{SUMMARY_DIMENSIONS_DDL}, imei_sum bigint, mid_sum bigint, project_code string, pt string"

TABLE_SCHEMAS = {
    "checkin_legacy": CHECKIN_LEGACY,
    "checkin_v5": CHECKIN_V5,
    "checkin_open": CHECKIN_OPEN,
    "device_regions": DEVICE_REGIONS,
    "province_names": PROVINCE_NAMES,
    "city_names": CITY_NAMES,
    "carrier_names": CARRIER_NAMES,
    "imei_history": IMEI_HISTORY,
    "mid_history": MID_HISTORY,
    "baseline_summary": DAILY_SUMMARY,
}
