"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables.

Used by tests and by anyone validating a job: rows are compared as multisets, floats with a small
relative tolerance, timestamps as wall-clock UTC text.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

from pyspark.sql import DataFrame


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, bool):
        return v
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict, str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(_norm(x) for x in r) for r in rows]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(_norm(x) for x in r) for r in cur.fetchall()]
    con.close()
    return cols, rows


def _close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return False
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y) for x, y in zip(a, b))
    return False


def _key(row):
    return tuple((x is None, repr(x) if not isinstance(x, (int, float)) else f"{float(x):.6e}") for x in row)


def diff_rows(left: list[tuple], right: list[tuple], limit: int = 5) -> list[str]:
    """Empty when the multisets match; otherwise a few readable differences."""
    if len(left) != len(right):
        return [f"row counts differ: {len(left)} != {len(right)}"]
    ls, rs = sorted(left, key=_key), sorted(right, key=_key)
    out = []
    for a, b in zip(ls, rs):
        if not (len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))):
            out.append(f"{a} != {b}")
            if len(out) >= limit:
                break
    return out


def compare_with_sql(df: DataFrame, sql: str, tables_dir: str) -> list[str]:
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(sql, tables_dir)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return [f"columns differ: {scols} != {dcols}"]
    return diff_rows(srows, drows)
