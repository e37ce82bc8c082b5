"""Feed loading, region joins and counting on small tables made up for the test."""

import uuid

import pytest
from pyspark.sql import functions as F

from firstseen import spec
from firstseen.jobs import activation, cleansing, feeds
from firstseen.operators import metrics, schema_ops
from firstseen.plans import reports
from firstseen.session import shared_work_dir
from firstseen.sources import schemas

DAY, OTHER_DAY = "2024-03-15", "2024-03-16"


@pytest.fixture(scope="module")
def save(spark):
    """Write rows (dictionaries; missing columns are null) as input tables."""

    def write(**tables):
        root = f"{shared_work_dir(spark)}/made-up-{uuid.uuid4().hex}"
        for name, rows in tables.items():
            spark.createDataFrame(rows, schemas.TABLE_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
        return root

    return write


def test_device_feeds_are_stacked_decoded_and_typed(spark, save):
    row = {"id": 1, "feed": "v4device", "pt": DAY, "mid": "m1", "CO4": "222", "plat": "46001", "CO10": "x"}
    root = save(
        checkin_legacy=[
            row | {"up_time": "12.5", "istest_device": "1", "is_push": "true"},
            row | {"up_time": "12.5", "istest_device": "1", "is_push": "true"},
            row | {"feed": "oldv4device", "mid": None, "up_time": "n/a", "istest_device": "", "is_push": "0"},
            row | {"feed": "v3device"},
            row | {"pt": OTHER_DAY},
        ]
    )
    got = feeds.load_device_feeds(spark, root, day=DAY)
    assert not {"id", "feed", "plat", *[f"CO{i}" for i in range(1, 7)]} & set(got.columns)
    assert {k: t for k, t in got.dtypes if k in spec.COERCED_TYPES} == {
        "up_time": "float", "last_checktime": "float", "istest_device": "int", "is_push": "int"
    }
    rows = got.select("mid", "imei2", "sim1_carrier", "CO10", "up_time", "istest_device", "is_push").collect()
    assert sorted(map(tuple, rows), key=str) == [
        ("m1", "222", "46001", "x", 12.5, 1, None),
        ("m1", "222", "46001", "x", 12.5, 1, None),
        (None, "222", "46001", "x", None, None, 0),
    ]


def test_region_feed_keeps_one_whole_row_a_key(spark, save):
    row = {"feed": "v4region", "pt": DAY, "imei": "1", "ip": "a", "mid": "m"}
    root = save(
        device_regions=[
            row | {"country_en": "France", "ctiy_en": "Paris"},
            row | {"country_en": "Chile", "ctiy_en": "Arica"},
            row | {"mid": None, "country_en": "", "ctiy_en": "unknown"},
            row | {"mid": None, "country_en": "", "ctiy_en": "unknown"},
            row | {"feed": "v5region", "mid": "other"},
            row | {"pt": OTHER_DAY, "mid": "other"},
        ]
    )
    got = {r["mid"]: (r["country_en"], r["city_en"]) for r in feeds.load_region_feed(spark, root, day=DAY).collect()}
    assert feeds.load_region_feed(spark, root, day=DAY).count() == 2
    assert got[None] == ("", "unknown")
    assert got["m"] in {("France", "Paris"), ("Chile", "Arica")}


def test_regions_join_on_complete_equal_keys_only(spark, save):
    place = {"feed": "v5region", "pt": DAY, "ip": "a", "country_en": "France", "ctiy_en": "Paris"}
    root = save(
        checkin_v5=[
            {"id": 1, "pt": DAY, "imei": "1", "mid": "m", "ip": "a"},
            {"id": 1, "pt": DAY, "imei": "1", "mid": "m", "ip": "a"},
            {"id": 2, "pt": DAY, "imei": "1", "mid": None, "ip": "a"},
            {"id": 3, "pt": DAY, "imei": "1 ", "mid": "m", "ip": "a"},
            {"id": 4, "pt": OTHER_DAY, "imei": "1", "mid": "m", "ip": "a"},
        ],
        device_regions=[
            place | {"imei": "1", "mid": "m"},
            place | {"imei": "1", "mid": "m"},
            place | {"imei": "1", "mid": None},
            place | {"imei": "1", "mid": "m", "pt": OTHER_DAY},
        ],
    )
    got = cleansing.join_device_region(spark, root)
    assert [tuple(r) for r in got.select("id", "mid", "country_en", "city_en").collect()] == [(1, "m", "France", "Paris")] * 2


def test_history_keys_of_both_identities(spark):
    ddl = "pt string, oem string, product string, region string, operator string, imei string, imei2 string, mid string, ip string"
    new = spark.createDataFrame([(DAY, "o", "p", "r", None, "1", "2", "m", "a")], ddl)
    imei, mid = (schema_ops.project_history_keys(new, kind) for kind in ("imei", "mid"))
    assert imei.columns == [*spec.PROJECT, "imei", "imei2", "pt"]
    assert mid.columns == [*spec.PROJECT, "mid", "pt"]
    assert tuple(imei.first()) == ("o", "p", "r", None, "1", "2", DAY)
    assert tuple(mid.first()) == ("o", "p", "r", None, "m", DAY)


def test_counts_and_both_ways_of_merging_them(spark):
    rows = [("a", "x", "1", "m1"), ("a", "x", None, "m2"), ("a", None, "2", "m3"), ("a", None, "2", None), ("b", "x", "3", None)]
    df = spark.createDataFrame(rows, "d1 string, d2 string, imei2 string, mid string")
    dims = ["d1", "d2"]
    imei = metrics.count_by_dimensions(df, "imei2", "imei_sum", dims)
    mid = metrics.count_by_dimensions(df, "mid", "mid_sum", dims)
    assert {tuple(r) for r in imei.collect()} == {("a", "x", 1), ("a", None, 2), ("b", "x", 1)}
    assert {tuple(r) for r in mid.collect()} == {("a", "x", 2), ("a", None, 1), ("b", "x", 0)}

    padded_imei = metrics.count_zero_padded(df, "imei2", "imei_sum", "mid_sum", dims)
    padded_mid = metrics.count_zero_padded(df.where("d1 = 'a'"), "mid", "mid_sum", "imei_sum", dims)
    assert {tuple(r) for r in padded_imei.collect()} == {("a", "x", 1, 0), ("a", None, 2, 0), ("b", "x", 1, 0)}
    assert dict(padded_imei.dtypes)["mid_sum"] == "bigint"
    union = metrics.merge_counts_union(padded_imei, padded_mid, dims)
    assert sorted(map(tuple, union.collect()), key=str) == [("a", "x", 1, 2), ("a", None, 2, 1), ("b", "x", 1, 0)]

    outer = metrics.merge_counts_outer(imei, mid.where("d1 = 'a'"), dims)
    assert sorted(map(tuple, outer.collect()), key=str) == [
        ("a", "x", 1, 2), ("a", None, 2, None), ("a", None, None, 1), ("b", "x", 1, None)
    ]


def test_count_jobs_use_all_dimensions_of_the_open_feed(spark, save):
    row = {"id": 1, "pt": DAY, "oem": "o", "imei2": "1", "mid": "m", "ctiy_en": "Paris"}
    root = save(checkin_open=[row, row | {"mid": None}, row | {"ctiy_en": None, "imei2": None}, row | {"pt": OTHER_DAY}])

    def rows(df, *measures):
        assert df.columns == [*spec.DIMENSIONS, *measures]
        return sorted(map(tuple, df.select("city_en", *measures).collect()), key=str)

    assert rows(activation.count_by_dimensions(spark, root), "mid_sum") == [("Paris", 1), (None, 1)]
    assert rows(activation.count_zero_padded(spark, root), "imei_sum", "mid_sum") == [("Paris", 2, 0), (None, 0, 0)]
    assert rows(activation.merge_counts_union(spark, root), "imei_sum", "mid_sum") == [("Paris", 2, 1), (None, 0, 1)]
    # Every combination has null dimensions here, so none of them meet.
    assert rows(activation.merge_counts_outer(spark, root), "imei_sum", "mid_sum") == [
        ("Paris", 2, None), ("Paris", None, 1), (None, 0, None), (None, None, 1)
    ]


def test_summary_and_history_differ_on_the_wrong_day_only(spark):
    summary = spark.createDataFrame([(DAY, 1, 1), (DAY, 1, 0), (OTHER_DAY, 1, 0)], "pt string, imei_sum long, mid_sum long")
    imei = spark.createDataFrame([(DAY, "1"), (DAY, None)], "pt string, imei2 string")
    mid = spark.createDataFrame([(DAY, "m"), (DAY, None)], "pt string, mid string")
    got = reports.summary_history_consistency(summary, imei, mid, "2024-03-14", OTHER_DAY).orderBy("pt")
    assert [tuple(r) for r in got.collect()] == [
        ("2024-03-14", 0, 0, 0, 0, True), (DAY, 2, 2, 1, 1, True), (OTHER_DAY, 1, 0, 0, 0, False)
    ]


def test_schema_drift_is_read_from_the_files(spark, save):
    none = {"id": 1, "pt": DAY}
    root = save(checkin_legacy=[none], checkin_open=[none], device_regions=[none])
    v5 = spark.createDataFrame([none], schemas.CHECKIN_V5)
    v5.drop("brands", "esim_state").write.parquet(f"{root}/checkin_v5.parquet")
    v5.select("id", F.lit(1).alias("Added")).write.mode("append").parquet(f"{root}/checkin_v5.parquet")
    got = {r["column_name"]: r for r in reports.feed_schema_drift(spark, root, DAY).collect()}
    assert got["added"]["in_v5"] and not got["added"]["survives"]
    assert not got["brands"]["in_v5"] and got["brands"]["in_legacy"]
    assert "esim_state" not in got
    assert got["city_en"]["in_regions"] and got["city_en"]["survives"]
