"""Wide rows that move as few bytes: texts in one column, days dealt once."""

from collections import Counter

from firstseen.operators.schema_ops import with_packed_text
from firstseen.plans import activations
from firstseen.plans.unify import cleaned_checkins
from firstseen.sources.tables import joins_keep_deals


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_packed_texts_return_as_they_were(spark):
    # Awkward values made up for the test.
    texts = [None, "", "0", "null", 'a"b\\c', 'x","y\n\t z ', "中国\U0001f600", "\x00\x1f", "[1]"]
    rows = [(t, i, texts[i - 1], float(i), "k") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "a string, n int, b string, f float, k string")
    seen = []

    def step(packed):
        seen.extend(packed.columns)
        return packed.repartition(3, "k").selectExpr("*", "n + 1 AS more")

    out = with_packed_text(df, ["k"], step)
    assert len(seen) == 4 and not {"a", "b"} & set(seen)
    assert out.columns == [*df.columns, "more"] and out.schema.fields[:5] == df.schema.fields
    assert Counter(tuple(r) for r in out.collect()) == Counter((*r, r[1] + 1) for r in rows)


def test_region_join_and_day_write_share_a_shuffle(spark, data_dir):
    """Check-ins, regions and the third-party feed are each shuffled once, and by day."""
    tables, days = f"{data_dir}/sf0.001", ("2024-03-14", "2024-03-16")
    with joins_keep_deals(spark):
        rows = cleaned_checkins(spark, tables, *days, whole_rows=True, parts=2)
        shuffles = [line for line in _plan(rows).splitlines() if "Exchange hashpartitioning(" in line and "REPARTITION" in line]
        assert len(shuffles) == 3 and all("hashpartitioning(pt#" in line for line in shuffles)
        dealt = Counter(tuple(r) for r in rows.collect())
    plain = Counter(tuple(r) for r in cleaned_checkins(spark, tables, *days).collect())
    assert dealt == plain


def test_a_range_writes_few_files_per_day(spark, data_dir):
    warehouse = activations.new_warehouse(spark)
    activations.run_days(spark, f"{data_dir}/sf0.001", warehouse, "2024-03-14", "2024-03-17")
    files = warehouse.read(spark, "cleaned_checkins").inputFiles()
    per_day = Counter(f.split("/pt=")[1].split("/")[0] for f in files)
    # 8 shuffle partitions over 4 days: 4 parts a day, for joined and for third-party check-ins.
    assert len(per_day) == 4 and max(per_day.values()) <= 8
