"""Plan properties that matter at scale: no Python in the hot path, day
filters reach the scans, lookups are broadcast, history is not."""

from firstseen.jobs import activation
from firstseen.operators import dedup
from firstseen.plans.unify import cleaned_checkins
from firstseen.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_python_and_broadcasts_lookups(spark, data_dir):
    plan = _plan(cleaned_checkins(spark, f"{data_dir}/sf0.001", "2024-03-15"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("BroadcastHashJoin") >= 4
    assert "PushedFilters: [IsNotNull(pt), EqualTo(pt,2024-03-15)" in plan


def test_history_scan_is_filtered_and_key_only(spark, data_dir):
    t = Tables(f"{data_dir}/sf0.001")
    cleaned = cleaned_checkins(spark, t, "2024-03-15")
    hist = t.read(spark, "imei_history").where("pt < '2024-03-15'")
    plan = _plan(dedup.first_seen_by_imei(cleaned, hist))
    assert "LessThan(pt,2024-03-15)" in plan
    assert "WindowGroupLimit" in plan
    scan = [line for line in plan.splitlines() if "imei_history" in line][0]
    assert "ReadSchema: struct<oem:string,product:string,region:string,operator:string,imei2:string,pt:string>" in scan


def test_counting_new_keys_reads_no_bulky_columns(spark, data_dir):
    plan = _plan(activation.daily_new_devices_by_project(spark, f"{data_dir}/sf0.001"))
    assert "imei" in plan and "Window" in plan
    assert "devicesinfoExt" not in plan and "serial" not in plan


def test_history_never_passes_the_driver(spark):
    """Even a history small enough for a broadcast is matched where the keys are."""
    rows = spark.createDataFrame([("2024-01-02", k, k) for k in ("a", "b", None)], "pt string, k string, v string")
    history = spark.createDataFrame([("a",), (None,)], "k string")
    for new in (dedup.first_seen(rows, history, ["k"]), dedup.first_seen_keys(rows, history, ["k"])):
        assert "Broadcast" not in _plan(new)
        assert {r["k"] for r in new.collect()} == {"b", None}
