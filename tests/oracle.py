"""Compare a Spark result with expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.9e}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else "nan"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_matches(df, sf_dir: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duck_rows(sf_dir, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = [tuple(r) for r in df.collect()]
    if ordered:
        g = [tuple(_norm(x) for x in r) for r in got]
        e = [tuple(_norm(x) for x in r) for r in expected]
    else:
        g, e = normalise(got), normalise(expected)
    assert len(g) == len(e), f"row counts differ: {len(g)} vs {len(e)}"
    for a, b in zip(g, e):
        assert a == b, f"row differs:\n spark  {a}\n duckdb {b}"


def plan_text(df) -> str:
    """The formatted physical plan of ``df``."""
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()
