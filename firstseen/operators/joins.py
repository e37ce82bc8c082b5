"""Join helpers shared by the enrichment and dedup operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast policy: lookup joins carry no broadcast hint. Spark's planner
# broadcasts a join side only when its estimated size is under
# `spark.sql.autoBroadcastJoinThreshold`, and adaptive execution re-checks
# with the real size at run time; beyond that bound the join is a sort-merge
# join. Large inputs (feeds, regions, history) therefore never get shipped to
# every executor, whatever their growth, while the small lookups are.


def prefixed(df: DataFrame, prefix: str) -> DataFrame:
    """All columns renamed with a prefix, to keep join sides apart."""
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def equal_on(left: DataFrame, right: DataFrame, keys: list[str], right_prefix: str):
    """Equality of `keys` between `left` and a prefixed `right`; null never matches."""
    cond = None
    for k in keys:
        e = left[k] == right[right_prefix + k]
        cond = e if cond is None else cond & e
    return cond
