"""First-seen detection on a two-day scenario (rows made up for the test).

Day 1 gives 3 new IMEI keys and 4 new MIDs, day 2 gives 5 and 5, whichever
duplicate survives; the one-pass range result equals running the days in
order, and swapping the two IMEI slots never changes the keys."""

from pyspark.sql import functions as F

from firstseen import spec
from firstseen.operators import dedup
from firstseen.functions import expressions as X

ROWS = [
    (1, "2024-01-01", "p", "c", "111", "222", "m1"),
    (2, "2024-01-01", "p", "c", "222", "111", "m2"),
    (3, "2024-01-01", "p", "c", "333", "", "m3"),
    (4, "2024-01-01", "p", None, "444", "555", "m4"),
    (5, "2024-01-02", "p", "c", "222", "111", "m1"),
    (6, "2024-01-02", "p", "c", "100", "222", "m5"),
    (7, "2024-01-02", "p", "c", "333", "334", "m3"),
    (8, "2024-01-02", "p", None, "444", "555", "m4"),
    (9, "2024-01-02", "q", "c", "111", "222", "m1"),
    (10, "2024-01-02", "p", "c", "bad!", "", "m6"),
    (11, "2024-01-02", "p", "c", None, "", "m7"),
    (12, "2024-01-02", "p", "c", "666", "", None),
]
SCHEMA = "row_id long, pt string, product string, operator string, imei string, imei2 string, mid string"


def _checkins(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    return df.select(
        "row_id", "pt", F.lit("o").alias("oem"), "product", F.lit("r").alias("region"), "operator",
        X.first_match_or_missing("imei", spec.RULES["imei"]).alias("imei"), "imei2", "mid",
    )


def _empty_history(spark, kind):
    ddl = "oem string, product string, region string, operator string, imei string, imei2 string, pt string"
    if kind == "mid":
        ddl = "oem string, product string, region string, operator string, mid string, pt string"
    return spark.createDataFrame([], ddl)


def _totals(new_imei, new_mid):
    imei = {r["pt"]: r["n"] for r in new_imei.groupBy("pt").agg(F.count(F.lit(1)).alias("n")).collect()}
    mid = {r["pt"]: r["n"] for r in new_mid.groupBy("pt").agg(F.count("mid").alias("n")).collect()}
    return imei, mid


def _day_by_day(spark):
    rows = _checkins(spark)
    hist_imei, hist_mid = _empty_history(spark, "imei"), _empty_history(spark, "mid")
    outs_imei, outs_mid = [], []
    for day in ["2024-01-01", "2024-01-02"]:
        today = rows.where(F.col("pt") == day)
        ni = dedup.first_seen_by_imei(today, hist_imei)
        nm = dedup.first_seen_by_mid(today, hist_mid)
        outs_imei.append(ni)
        outs_mid.append(nm)
        hist_imei = hist_imei.unionByName(ni.select(*spec.PROJECT, "imei", "imei2", "pt"))
        hist_mid = hist_mid.unionByName(nm.select(*spec.PROJECT, "mid", "pt"))
    return outs_imei[0].unionByName(outs_imei[1]), outs_mid[0].unionByName(outs_mid[1])


def test_two_day_totals_day_by_day(spark):
    imei, mid = _totals(*_day_by_day(spark))
    assert imei == {"2024-01-01": 3, "2024-01-02": 5}
    assert mid == {"2024-01-01": 4, "2024-01-02": 5}


def test_range_equals_day_by_day(spark):
    rows = _checkins(spark)
    ni = dedup.first_seen_by_imei(rows, _empty_history(spark, "imei"))
    nm = dedup.first_seen_by_mid(rows, _empty_history(spark, "mid"))
    one_pass = {tuple(r) for r in ni.select("pt", *spec.IMEI_KEY).collect()}
    di, dm = _day_by_day(spark)
    assert one_pass == {tuple(r) for r in di.select("pt", *spec.IMEI_KEY).collect()}
    assert {tuple(r) for r in nm.select("pt", *spec.MID_KEY).collect()} == {
        tuple(r) for r in dm.select("pt", *spec.MID_KEY).collect()
    }


def test_swapping_slots_keeps_keys(spark):
    rows = _checkins(spark)
    swapped = rows.withColumns({"imei": F.col("imei2"), "imei2": F.col("imei")})
    hist = _empty_history(spark, "imei")
    a = {tuple(r) for r in dedup.first_seen_by_imei(rows, hist).select("pt", *spec.IMEI_KEY).collect()}
    b = {tuple(r) for r in dedup.first_seen_by_imei(swapped, hist).select("pt", *spec.IMEI_KEY).collect()}
    assert a == b


def test_history_removes_keys_but_null_parts_never_match(spark):
    rows = _checkins(spark).where(F.col("pt") == "2024-01-02")
    hist = spark.createDataFrame(
        [("o", "p", "r", "c", "0", "334", "2023-12-31"), ("o", "p", "r", None, "444", "555", "2023-12-31")],
        "oem string, product string, region string, operator string, imei string, imei2 string, pt string",
    )
    keys = {r["imei2"] for r in dedup.first_seen_by_imei(rows, hist).collect()}
    assert "334" not in keys
    assert "555" in keys


def test_dedup_keeps_one_whole_row_per_key_with_null_keys_equal(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, None, "b"), (3, "k", "c")], "id long, k string, v string")
    out = dedup.dedup_by_key(df, ["k"]).collect()
    assert len(out) == 2
    assert {(r["id"], r["v"]) for r in out} <= {(1, "a"), (2, "b"), (3, "c")}


def test_except_rows_treats_nulls_as_equal(spark):
    a = spark.createDataFrame([("x", None), ("x", None), ("y", "1")], "a string, b string")
    b = spark.createDataFrame([("x", None)], "a string, b string")
    assert [tuple(r) for r in dedup.except_rows(a, b).collect()] == [("y", "1")]
