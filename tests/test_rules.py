"""Golden cases of the validation rules and the carrier normalization.

Inputs are made up for the test; each case gives a raw value and the value
after the column's complete rule chain."""

import pytest

from firstseen import spec
from firstseen.operators import cleanse

CASES = [
    ("imei", "861234567890123", "861234567890123"),
    ("imei", "aa:bb:cc:dd:ee:ff", "aa:bb:cc:dd:ee:ff"),
    ("imei", "86 12", "0"),
    ("imei", "", "0"),
    ("imei", None, "0"),
    ("imei", "123\n", "123"),
    ("imei", "123\n\n", "0"),
    ("ip", "999.1.1.1", "999.1.1.1"),
    ("ip", "::1", "0"),
    ("mac", "0A:1b:2C:3d:4E:5f", "0A:1b:2C:3d:4E:5f"),
    ("mac", "0A-1b-2C-3d-4E-5f", "0"),
    ("sn", "AB12", "AB12"),
    ("sn", "AB-12", "0"),
    ("province", "江苏 无锡", "江苏 无锡"),
    ("provinceCode", "a^b", "0"),
    ("city", "Orléans", "0"),
    ("city", "a\tb", "0"),
    ("cityCode", "a+b=c", "a+b=c"),
    ("resolution", "x12345#67890", "2345#6789"),
    ("resolution", "w1080#2340px", "1080#2340"),
    ("resolution", "720*1280", "0"),
    ("language", "zh_CN", "zh_CN"),
    ("language", "zh-CN", "0"),
    ("sdkversion", "23", "23"),
    ("sdkversion", "123", "0"),
    ("imsi", "46000123", "46000123"),
    ("imsi", "46000x", "0"),
]

BRANDS = [
    ("x中国移动中国电信", "46007"),
    ("中国电信", "46005"),
    ("中国联通3G", "46001"),
    ("中国联通 3G", "46001"),
    ("未知", "unknown"),
    ("蜗牛移动", "0"),
    ("46001123", "46001"),
    ("460011234567890", "46001"),
    ("4600112", "4600112"),
    ("T-Mobile", "T-Mobile"),
    ("CHN-UNICOM", "CHN-UNICOM"),
    ("China Mobile", "0"),
    ("no service", "0"),
    (None, "0"),
]


@pytest.mark.parametrize("column,raw,expected", CASES)
def test_rule(spark, column, raw, expected):
    df = spark.createDataFrame([(raw,)], f"{column} string")
    rules = spec.RULES_BEFORE_CARRIER + spec.RULES_AFTER_CARRIER
    assert cleanse.clean_by_regex(df, rules).first()[0] == expected


def test_carrier_normalization(spark):
    df = spark.createDataFrame(BRANDS, "brands string, expected string")
    got = cleanse.normalize_carrier(df).collect()
    assert [(r["brands"], r["expected"]) for r in got] == [(e, e) for _, e in BRANDS]


def test_dictionary_drops_nulls_and_keeps_greatest(spark):
    rows = [("a", "x"), ("a", "y"), ("b", None), (None, "z"), ("", "e"), ("0", None)]
    lookup = cleanse.load_dictionary(spark.createDataFrame(rows, "k string, v string"))
    assert sorted(tuple(r) for r in lookup.collect()) == [("", "e"), ("a", "y")]


def test_correct_by_dictionary_keeps_value_on_miss(spark):
    df = spark.createDataFrame([("江苏", "old"), ("火星", "keep"), (None, "n")], "province_zh string, province_en string")
    lookup = cleanse.load_dictionary(spark.createDataFrame([("江苏", "Jiangsu")], "k string, v string"))
    got = cleanse.correct_by_dictionary(df, "province_en", "province_zh", lookup).collect()
    assert sorted((r[0] or "", r[1]) for r in got) == [("", "n"), ("江苏", "Jiangsu"), ("火星", "keep")]
