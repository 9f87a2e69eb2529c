"""Checking a job's result against SQL that states it, run by DuckDB over the same files.

Used by the test suites: ``reference_rows`` runs SQL with every parquet table
of a folder registered as a view, and ``assert_same_rows`` compares a Spark
result with those rows, ignoring order and tolerating float rounding.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

from pyspark.sql import DataFrame


def reference_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` with each ``<name>.parquet`` of ``data_dir`` as a view."""
    import duckdb

    con = duckdb.connect()
    try:
        for path in glob.glob(os.path.join(data_dir, "*.parquet")):
            name = os.path.basename(path)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        rel = con.execute(sql)
        cols = [d[0] for d in rel.description]
        return cols, rel.fetchall()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return (3, "nan")
        return (2, f)
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    return (5, str(v))


def _sort_key(row):
    out = []
    for kind, v in row:
        if kind == 2:
            out.append((kind, round(v, 6) if abs(v) < 1e9 else float(f"{v:.9g}")))
        else:
            out.append((kind, v))
    return out


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(df: DataFrame, expected_cols: list[str], expected: list[tuple],
                     rel: float = 1e-6, abs_tol: float = 1e-9, check_names: bool = True) -> None:
    """Fail unless ``df`` holds the same rows as ``expected`` (any order)."""
    got_cols = df.columns
    if check_names:
        assert [c.lower() for c in got_cols] == [c.lower() for c in expected_cols], \
            f"columns differ: {got_cols} vs {expected_cols}"
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    got.sort(key=_sort_key)
    exp.sort(key=_sort_key)
    for i, (g, e) in enumerate(zip(got, exp)):
        ok = len(g) == len(e) and all(_close(a, b, rel, abs_tol) for a, b in zip(g, e))
        assert ok, f"row {i} differs:\n  got      {g}\n  expected {e}"
