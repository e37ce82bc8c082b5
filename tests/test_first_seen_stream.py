"""First-seen streams read no more of the check-ins than a key needs."""

from firstseen.sources.tables import Tables
from firstseen.streaming.first_seen import unseen_keys


def _landing(spark, data_dir, tmp_path) -> str:
    for name in ("checkin_legacy", "checkin_v5", "checkin_open", "device_regions", "province_names", "city_names", "carrier_names"):
        Tables(f"{data_dir}/sf0.001").read(spark, name).write.parquet(f"{tmp_path}/{name}")
    return str(tmp_path)


def test_stream_reads_only_what_decides_a_key(spark, data_dir, tmp_path):
    days = ["2024-03-14", "2024-03-15"]
    new = unseen_keys(spark, _landing(spark, data_dir, tmp_path), days, None, f"{tmp_path}/out", 0, "mid")
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "mid" in plan and "devicesinfoExt" not in plan and "resolution" not in plan
