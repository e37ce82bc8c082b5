"""Output layouts on one made-up cleaned row."""

from firstseen import spec
from firstseen.operators import schema_ops
from firstseen.plans.activations import CLEANED_DDL, DETAIL_DDL


def _row(spark):
    names = [p.split(" ")[0] for p in CLEANED_DDL.split(", ")]
    values = {n: f"v_{n}" for n in names}
    values.update(
        {"up_time": 12.0, "last_checktime": 1709327339.0, "istest_device": 0, "is_push": None,
         "secondoperator": "46001", "mid": "m1"}
    )
    return spark.createDataFrame([tuple(values[n] for n in names)], CLEANED_DDL)


def test_activation_detail_layout(spark):
    out = schema_ops.activation_detail_layout(_row(spark))
    assert ", ".join(f"{n} {t}" for n, t in out.dtypes) == DETAIL_DDL
    r = out.first().asDict()
    assert "mid" not in r
    assert r["sim2_mac"] == "46001" and r["second_operator"] == "46001"
    assert r["up_time"] == "12.0"
    assert r["last_checktime"] == "2024-03-01 21:09:20"
    assert r["istest_device"] == "FALSE" and r["is_push"] == "TRUE"
    assert all(r[n] == "0" for n in spec.FILLER_COLUMNS) and len(spec.FILLER_COLUMNS) == 37
    assert r["ctiy_en"] == "v_city_en" and r["col4"] == "v_gcmid" and r["current_spn"] == "v_sim1_spn"


def test_summary_layout_and_project_code(spark):
    counts = spark.createDataFrame(
        [("2024-03-01", *[None if d == "operator" else f"v_{d}" for d in spec.DIMENSIONS], 2, 1)],
        "pt string, " + ", ".join(f"{d} string" for d in spec.DIMENSIONS) + ", imei_sum long, mid_sum long",
    )
    out = schema_ops.summary_layout(counts)
    assert out.columns == ["pt", *spec.SUMMARY_DIMENSIONS, "imei_sum", "mid_sum", "project_code"]
    assert out.first()["project_code"] == "v_oem_v_product_v_region_null"
