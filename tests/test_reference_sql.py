"""Jobs whose result plain SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import duckdb
import pytest

from wildrange import jobs
from wildrange.oracles import ORACLE_SQL


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.timestamp()
    return v


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("level", ["sf0.001", "odd"])
def test_job_matches_sql(spark, name, level):
    root = os.path.join(os.environ["TEST_DATA_DIR"], level)
    got = getattr(jobs, name)(spark, root)
    cur = _duck(root).execute(ORACLE_SQL[name])
    cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert got.columns == cols
    assert _bag(got.collect()) == _bag(want)
