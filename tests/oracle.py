"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, tol_digits):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float))
                 else (1, f"{v:020.6f}") for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return abs(float(a) - float(b)) <= tol * max(1.0, 1e-9)
    return a == b


def assert_same_rows(spark_df, duck: tuple[list[str], list[tuple]], tol: float = 0.0100001,
                     columns: list[str] | None = None) -> int:
    """Same multiset of rows (floats within ``tol``); returns the row count."""
    duck_cols, duck_data = duck
    cols = columns or spark_df.columns
    assert [c.lower() for c in duck_cols] == [c.lower() for c in cols], (duck_cols, cols)
    s_rows = [tuple(_norm(r[c], None) for c in cols) for r in spark_df.select(*cols).collect()]
    d_rows = [tuple(_norm(v, None) for v in r) for r in duck_data]
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    s_sorted, d_sorted = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    bad = [(s, d) for s, d in zip(s_sorted, d_sorted)
           if not all(_close(a, b, tol) for a, b in zip(s, d))]
    assert not bad, bad[:5]
    return len(s_rows)
