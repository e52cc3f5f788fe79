"""Compare a Spark result with DuckDB running the query's own SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        target = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{target}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.date()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.date()
    if hasattr(v, "date") and callable(v.date) and type(v).__name__ == "datetime":
        return v.date()
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    return v


def _rows(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sql: str, root: str, rel: float = 1e-9) -> int:
    """Rows of ``spark_df`` equal the DuckDB rows as a multiset; floats compare with ``rel``."""
    columns = spark_df.columns
    left = _rows([r.asDict() for r in spark_df.collect()], columns)
    right_df = duckdb_result(sql, root)
    assert list(right_df.columns) == columns, (list(right_df.columns), columns)
    right = _rows(right_df.to_dict("records"), columns)
    assert len(left) == len(right), (len(left), len(right))
    left.sort(key=_key)
    right.sort(key=_key)
    for a, b in zip(left, right):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), (a, b)
    return len(left)
