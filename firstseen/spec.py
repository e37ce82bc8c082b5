"""Fixed vocabulary of the activation job: feed names, column renames, validation
patterns, carrier names, report dimensions and output layouts.

Everything here is data, not logic. Operators take these values as default
arguments so that a deployment with different feeds or rules can pass its own.
"""

from __future__ import annotations

# The project a device is counted for: (oem, product, region, operator).
# `region` is a sales region code, unrelated to geography.
PROJECT = ["oem", "product", "region", "operator"]

# Identity keys: a device is identified per project by its greater IMEI, and
# independently by its MID.
IMEI_KEY = PROJECT + ["imei2"]
MID_KEY = PROJECT + ["mid"]

# Raw device keys that join a check-in to its geography row.
REGION_KEYS = ["imei", "mid", "ip"]

# Feeds of each generation, as delivered under a day directory.
GEN4_FEEDS = ["v4device", "oldv4device", "v4deviceInfo_pad", "v4deviceInfoother"]
GEN3_FEEDS = ["v3device"]
GEN5_FEEDS = ["v5device"]
REGION_FEED = {3: "v3region", 4: "v4region", 5: "v5region"}

# Spare-slot decoding of device feeds: generic slot name -> real name.
DECODE_RENAMES = {
    "CO1": "sim1_spn",
    "CO2": "sim2_spn",
    "CO3": "sim2_imsi",
    "CO4": "imei2",
    "CO5": "esn",
    "CO6": "gcmid",
    "plat": "sim1_carrier",
}

# Older generations carry in spare slots what generation 5 has natively.
GENERATION_ALIGN_RENAMES = {
    "CO10": "rebootSign",
    "CO11": "selfSign",
    "CO12": "rebootAppVersion",
}

# Mixed-case names that are lower-cased before a table is written.
MIXED_CASE_COLUMNS = [
    "APNType", "provinceCode", "cityCode", "RELEASE", "deviceType", "devicesinfoExt",
    "networkType", "secondOperator", "CO7", "CO8", "CO9", "rebootSign", "selfSign",
    "rebootAppVersion",
]

# Columns whose raw type differs by feed, and the one type each is coerced to.
COERCED_TYPES = {
    "up_time": "float",
    "last_checktime": "float",
    "istest_device": "int",
    "is_push": "int",
}

# Geography columns of the region feeds (after `ctiy_en` is read as `city_en`).
GEOGRAPHY = [
    "continent_en", "continent_zh", "country_en", "country_zh", "province_en",
    "province_zh", "city_en", "city_zh", "country_type",
]

# Columns of region feeds that carry no information for the job.
REGION_DISCARDED = ["id", "feed", "push_time", "COL2", "COL3", "COL4", "COL5"]
OPEN_DISCARDED = ["id", "COL2", "COL3", "COL4", "COL5"]

# Free-text place fields: ASCII word characters, CJK U+4E00-U+9FA5, Unicode
# punctuation, marks and separators, and the four symbols $ | + =.
TEXT_PATTERN = "^[\\w\\u4e00-\\u9fa5\\pP\\pM\\pZ$|+=]+$"

# Validation rules, in the order the cleansing applies them. A value is
# replaced by its first match of the pattern, else by "0" (Java regex
# semantics: `$` also matches before one final line break).
RULES_BEFORE_CARRIER = [
    ("imei", "^[/0-9a-zA-Z_:-]+$"),
    ("ip", "^[0-9]{1,3}(\\.[0-9]{1,3}){3}$"),
    ("mac", "^[0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5}$"),
    ("sn", "^[A-Za-z0-9]+$"),
    ("province", TEXT_PATTERN),
    ("provinceCode", TEXT_PATTERN),
    ("city", TEXT_PATTERN),
    ("cityCode", TEXT_PATTERN),
    ("resolution", "[0-9]{3,4}#[0-9]{3,4}"),
]
BRANDS_PATTERN = "^[\\w+.-]+$"
RULES_AFTER_CARRIER = [
    ("language", "^[A-Za-z]{2}_[A-Za-z]{2}$"),
    ("sdkversion", "^[0-9]{1,2}$"),
    ("imsi", "^[0-9]+$"),
]
RULES = dict(RULES_BEFORE_CARRIER + [("brands", BRANDS_PATTERN)] + RULES_AFTER_CARRIER)

# Carrier names that may appear inside the SIM-1 network field, and the code
# each stands for ("0" marks virtual operators that are not counted).
CARRIER_NAME_CODES = {
    "中国电信": "46005",
    "中国移动": "46007",
    "中国联通": "46001",
    "未知": "unknown",
    "蜗牛移动": "0",
    "优友": "0",
    "京东通信": "0",
    "红豆电信": "0",
    "中麦通信": "0",
    "迪加通信": "0",
    "阿里通信": "0",
}
# A network field of only digits longer than this is an IMSI; its first five
# digits (MCC+MNC) are kept.
NETWORK_CODE_MAX_DIGITS = 7
NETWORK_CODE_LENGTH = 5

# The 24 dimensions the daily counts are grouped by (cleaned-table names).
DIMENSIONS = [
    "oem", "product", "region", "operator", "origin_version", "resolution", "brands",
    "release", "language", "appversion", "sdkversion", "sim1_carrier", "platform",
    "devicetype", "continent_en", "continent_zh", "country_en", "country_zh",
    "province_en", "province_zh", "city_en", "city_zh", "country_type", "data_version",
]

# Summary-table names of the dimensions that are renamed.
SUMMARY_RENAMES = {
    "appversion": "app_version",
    "city_en": "ctiy_en",
    "devicetype": "device_type",
    "platform": "phone_platform",
    "sdkversion": "sdk_version",
    "sim1_carrier": "operator_name",
}
SUMMARY_DIMENSIONS = [SUMMARY_RENAMES.get(c, c) for c in DIMENSIONS]

# Activation-detail names of cleaned columns (a superset of SUMMARY_RENAMES).
DETAIL_RENAMES = {
    **SUMMARY_RENAMES,
    "apntype": "apn_type",
    "citycode": "city_code",
    "provincecode": "province_code",
    "devicesinfoext": "devicesinfo_ext",
    "networktype": "network_type",
    "maingid": "main_gid",
    "secondgid": "second_gid",
    "secondoperator": "second_operator",
    "gcmid": "col4",
    "co7": "col6",
    "co8": "col7",
    "co9": "col8",
    "rebootappversion": "reboot_app_version",
    "rebootsign": "reboot_sign",
    "selfsign": "self_sign",
    "sim1_spn": "current_spn",
    "sim2_spn": "minor_spn",
    "sim2_imsi": "minor_imsi",
}

# The 37 constant filler columns of the activation-detail layout, all "0".
FILLER_COLUMNS = ["project_code", "md5_code", "seq_row", "import_time", "col5"] + [
    "last_" + c
    for c in [
        "ip", "mac", "sn", "sim", "time", "resolution", "brands", "release", "language",
        "app_version", "sdk_version", "imsi", "operator_name", "main_gid", "second_gid",
        "second_operator", "imei2", "sim2_mac", "sim2_carrier", "esn", "current_spn",
        "minor_spn", "minor_imsi", "continent_en", "continent_zh", "country_en",
        "country_zh", "province_en", "province_zh", "ctiy_en", "city_zh", "country_type",
    ]
]

# Reconciliation: the daily IMEI total may exceed the baseline by at most this.
RECONCILE_TOLERANCE = 800
