"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    """A comparable form: doubles rounded to 6 places, times as naive UTC, lists as tuples."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return str(v)
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_key(rows) -> list[str]:
    return sorted(repr(tuple(norm(x) for x in r)) for r in rows)


def diff(spark_df, sql: str, data_dir: str, limit: int = 5) -> str | None:
    """None when the Spark frame and the SQL give the same columns and rows, else a description."""
    cols, expected = duck_rows(sql, data_dir)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = rows_key([tuple(r) for r in spark_df.collect()])
    want = rows_key(expected)
    if got == want:
        return None
    only_got = sorted(set(got) - set(want))[:limit]
    only_want = sorted(set(want) - set(got))[:limit]
    return f"{len(got)} vs {len(want)} rows; spark only {only_got}; sql only {only_want}"
