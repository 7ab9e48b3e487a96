"""Compare Spark rows with SQL run in DuckDB over the same tables."""

from __future__ import annotations

import contextlib
import datetime as dt
import decimal
import io
import math
import os

import duckdb


def duck_rows(source_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB over every Parquet table of ``source_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(source_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{source_dir}/{name}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 5)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 5)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if x is not None else (True, "", 0) for x in row)


def canon(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(spark_rows, sql_rows):
    a = canon(tuple(r) for r in spark_rows)
    b = canon(sql_rows)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"


def physical_plan(df) -> str:
    """The text ``explain`` prints for ``df``."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()
