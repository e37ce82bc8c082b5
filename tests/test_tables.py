"""Day-partition writes, reads with declared schemas, and feed scans."""

import uuid

import pytest
from pyspark.sql import functions as F

from firstseen.sources import feeds
from firstseen.sources.tables import AVRO, overwrite_partitions, read_partitioned
from firstseen.session import shared_work_dir

DDL = "v long, pt string"


def _fresh(spark):
    return f"{shared_work_dir(spark)}/t-{uuid.uuid4().hex}"


def test_overwrite_replaces_only_its_days_and_empty_clears(spark):
    path = _fresh(spark)
    day1 = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-01")], DDL)
    day2 = spark.createDataFrame([(3, "2024-01-02")], DDL)
    overwrite_partitions(day1, path, ["2024-01-01"])
    overwrite_partitions(day1, path, ["2024-01-01"])
    overwrite_partitions(day2, path, ["2024-01-02"])
    overwrite_partitions(day2.limit(0), path, ["2024-01-02"])
    got = read_partitioned(spark, path, DDL)
    assert dict(got.dtypes)["pt"] == "string"
    assert sorted(tuple(r) for r in got.collect()) == [(1, "2024-01-01"), (2, "2024-01-01")]


def test_missing_table_reads_as_empty(spark):
    assert read_partitioned(spark, _fresh(spark), DDL).count() == 0


def test_scan_optional_feeds_fails_only_when_all_absent(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    df = feeds.scan_optional_feeds(spark, tables, ["v4device", "v4deviceInfo_car"], "2024-03-15")
    assert df.where(F.col("feed") != "v4device").count() == 0
    with pytest.raises(feeds.MissingFeedsError):
        feeds.scan_optional_feeds(spark, tables, ["v4deviceInfo_car"], "2024-03-15")


def test_declared_schema_keeps_day_as_text(spark, data_dir):
    df = feeds.scan_daily_feed(spark, f"{data_dir}/sf0.001", "v4device", "2024-03-15")
    assert dict(df.dtypes)["pt"] == "string"
    assert dict(df.dtypes)["last_checktime"] == "bigint"


def test_avro_feeds_and_partitions_round_trip(spark, data_dir):
    from firstseen.sources.tables import AVRO, Tables

    src = Tables(f"{data_dir}/sf0.001")
    root = _fresh(spark)
    legacy = src.read(spark, "checkin_legacy").where(F.col("pt").isin("2024-03-15", "2024-03-16"))
    legacy.write.format(AVRO).save(f"{root}/checkin_legacy.avro")
    avro = Tables(root, fmt=AVRO, suffix=".avro")
    got = feeds.scan_daily_feed(spark, avro, "v4device", "2024-03-15")
    expected = feeds.scan_daily_feed(spark, src, "v4device", "2024-03-15")
    assert got.dtypes == expected.dtypes
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)

    path = f"{root}/out"
    overwrite_partitions(legacy.select("id", "pt"), path, ["2024-03-15", "2024-03-16"], fmt=AVRO)
    back = read_partitioned(spark, path, "id long, pt string", fmt=AVRO)
    assert back.count() == legacy.count()


def test_day_survives_a_failed_write_and_a_rewrite_from_its_own_rows(spark):
    path = f"{_fresh(spark)}/out"
    days, ddl = ["2024-03-01", "2024-03-02"], "n long, pt string"
    overwrite_partitions(spark.createDataFrame([(1, days[0]), (2, days[1])], ddl), path, days)

    def rows():
        return sorted(map(tuple, read_partitioned(spark, path, ddl).collect()))

    failing = spark.range(100).select(F.assert_true(F.col("id") < 50).cast("long").alias("n"), F.lit(days[0]).alias("pt"))
    with pytest.raises(Exception, match="id"):
        overwrite_partitions(failing, path, days)
    assert rows() == [(1, days[0]), (2, days[1])]

    own = read_partitioned(spark, path, ddl)
    overwrite_partitions(own.where("n = 1").withColumn("n", F.col("n") + 10), path, days)
    assert rows() == [(11, days[0])]


def test_avro_days_are_written_compact(spark, tmp_path):
    rows = spark.createDataFrame([("a", "2024-03-01")], "mid string, pt string")
    overwrite_partitions(rows, str(tmp_path / "out"), ["2024-03-01"], fmt=AVRO)
    files = list((tmp_path / "out").rglob("part-*.avro"))
    assert files and all(b"zstandard" in f.read_bytes() for f in files)
