"""Comparison of Spark results with expected tables."""

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return _norm(v.item())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df: pd.DataFrame, columns) -> list:
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, expected: pd.DataFrame, tol: float = 1e-7):
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert set(cols) <= set(expected.columns), f"missing columns {set(cols) - set(expected.columns)}"
    a, b = rows_of(got, cols), rows_of(expected, cols)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if x == y:
                continue
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (ra, rb)
            elif isinstance(x, tuple) and isinstance(y, tuple):
                assert len(x) == len(y), (ra, rb)
                for p, q in zip(x, y):
                    if p == q:
                        continue
                    if isinstance(p, float) and isinstance(q, float):
                        assert abs(p - q) <= tol * max(1.0, abs(q)), (ra, rb)
                    else:
                        assert p == q, (ra, rb)
            else:
                assert x == y, (ra, rb)


def duck_frame(con, sql: str) -> pd.DataFrame:
    """DuckDB result as plain Python values (NULLs inside lists stay None)."""
    rel = con.sql(sql)
    return pd.DataFrame(rel.fetchall(), columns=rel.columns)
