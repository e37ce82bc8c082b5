"""Each job with a DuckDB statement of its result returns exactly those rows."""

import math
from pathlib import Path

import duckdb
import pytest

from firstseen.jobs import activation, analytics, cleansing, devices, feeds, oracles, reports

MODULES = [feeds, cleansing, activation, reports, analytics, devices]


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def con(data_dir):
    c = duckdb.connect()
    folder = Path(data_dir) / "sf0.01"
    for f in folder.glob("*.parquet"):
        c.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return c


@pytest.mark.parametrize("name", sorted(oracles.oracle_sql()))
def test_job_matches_oracle(spark, data_dir, con, name):
    expected = con.execute(oracles.oracle_sql()[name]).fetchall()
    columns = [d[0] for d in con.description]
    df = _job(name)(spark, f"{data_dir}/sf0.01")
    assert df.columns == columns
    assert _rows(df.collect()) == _rows(expected)
