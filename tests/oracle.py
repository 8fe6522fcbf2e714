"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(df, con, sql: str, key: list, rel: float = 1e-9) -> int:
    """Spark rows equal the SQL rows, matched by ``key`` columns."""
    cols = df.columns
    got = {tuple(_norm(r[c]) for c in key): r for r in df.collect()}
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want_rows = cur.fetchall()
    assert names == cols, (names, cols)
    want = {}
    for r in want_rows:
        rd = dict(zip(names, r))
        want[tuple(_norm(rd[c]) for c in key)] = rd
    assert len(got) == len(df.collect()), "duplicate keys in the Spark result"
    assert len(want) == len(want_rows), "duplicate keys in the SQL result"
    missing = set(want) - set(got)
    extra = set(got) - set(want)
    assert not missing and not extra, (sorted(missing, key=repr)[:5], sorted(extra, key=repr)[:5])
    for k, rd in want.items():
        row = got[k]
        for c in cols:
            assert _close(row[c], rd[c], rel), (k, c, row[c], rd[c])
    return len(want)
