"""Compare a Spark result with the same query stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from susceptra.sources.tables import STUDY_TABLES


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral_value() else str(v.normalize())
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return f"{v:.6g}"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return str(v)


def duck_rows(root: str, sql: str, tables=STUDY_TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW \"{t}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, root: str, sql: str) -> int:
    """Rows of ``df`` equal the SQL's rows as multisets, column by column name."""
    cols, rows = duck_rows(root, sql)
    spark_rows = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    want = Counter(tuple(_norm(v) for v in r) for r in rows)
    got = Counter(tuple(_norm(v) for v in r) for r in spark_rows)
    if want != got:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(
            f"{len(rows)} oracle rows vs {len(spark_rows)} spark rows; cols={cols}\n"
            f"missing from spark: {missing}\nextra in spark: {extra}"
        )
    return len(rows)
