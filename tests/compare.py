"""Comparing a Spark result with rows from DuckDB, order-free."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``root`` as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _json_value(v: str):
    """A JSON-looking text as its parsed value, so engines that print the
    same number or nested value differently still compare equal."""
    import json

    t = v.strip()
    if t[:1] in "{[-0123456789" and t:
        try:
            return ("json", norm(json.loads(t)))
        except ValueError:
            return v
    return v


def norm(v, in_map: bool = False):
    """A comparable form of one value from either engine."""
    if v is None:
        return None
    if in_map and isinstance(v, str):
        return _json_value(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v.as_tuple().exponent <= -1 else str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=False), in_map)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted(((k, norm(x, True)) for k, x in v.items()), key=repr))
    if isinstance(v, int) and not isinstance(v, bool):
        return v

    return v


def rows_of(spark_rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in spark_rows), key=repr)


def assert_same(spark_df, duck_rows, columns=None):
    """Spark rows and DuckDB rows hold the same multiset of values."""
    cols = columns or spark_df.columns
    got = rows_of(spark_df.select(*cols).collect())
    want = sorted((tuple(norm(x) for x in r) for r in duck_rows), key=repr)
    from collections import Counter

    g, w = Counter(got), Counter(want)
    only_spark = list((g - w).elements())
    only_sql = list((w - g).elements())
    assert not only_spark and not only_sql, (
        f"{len(only_spark)} rows only in spark, {len(only_sql)} only in sql; "
        f"spark: {only_spark[:2]} sql: {only_sql[:2]}"
    )
