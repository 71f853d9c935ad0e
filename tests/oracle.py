"""Run DuckDB reference SQL over the test tables and compare with Spark results."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["grids", "light_tiles", "pop_tiles", "zone_cells", "zone_shapes", "stack_chunks", "light_archive", "pop_archive"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(base: str, query: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(query)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _close(x, y, rel: float, abs_: float) -> bool:
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, float) or isinstance(y, float):
        return abs(float(x) - float(y)) <= max(abs_, rel * max(abs(float(x)), abs(float(y))))
    if isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
        return len(x) == len(y) and all(_close(_norm(a), _norm(b), rel, abs_) for a, b in zip(x, y))
    return x == y


def assert_same(spark_df, base: str, query: str, keys: list[str], rel: float = 1e-6,
                abs_: float = 1e-9) -> int:
    """Spark rows equal DuckDB rows by key, floats within tolerance. Returns row count."""
    cols, want = duck_rows(base, query)
    got_rows = spark_df.select(*cols).collect()
    idx = [cols.index(k) for k in keys]
    want_map = {tuple(_norm(r[i]) for i in idx): r for r in want}
    got_map = {tuple(_norm(r[i]) for i in idx): tuple(r) for r in got_rows}
    assert len(want_map) == len(want), "reference keys repeat"
    assert len(got_map) == len(got_rows), "result keys repeat"
    missing = set(want_map) - set(got_map)
    extra = set(got_map) - set(want_map)
    assert not missing and not extra, f"missing {sorted(missing)[:5]} extra {sorted(extra)[:5]}"
    for k, w in want_map.items():
        g = got_map[k]
        for c, a, b in zip(cols, g, w):
            assert _close(_norm(a), _norm(b), rel, abs_), f"{k} {c}: spark {a} reference {b}"
    return len(want)
