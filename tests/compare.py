"""Row-set comparison between a Spark result and the same result computed by DuckDB."""

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, (list, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _rows(pdf: pd.DataFrame, cols):
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, v if not isinstance(v, float) else round(v, 6)) for v in row)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime()
    if hasattr(b, "to_pydatetime"):
        b = b.to_pydatetime()
    return a == b


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, key=None, rel=1e-9, abs_tol=1e-9):
    """Same columns (by name) and same multiset of rows, floats within tolerance."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    missing = [c for c in cols if c not in duck_pdf.columns]
    assert not missing, f"expected result lacks columns {missing}"
    sort_cols = key or cols
    a = sorted(_rows(got, cols), key=lambda r: _key([r[cols.index(c)] for c in sort_cols]))
    b = sorted(_rows(duck_pdf, cols), key=lambda r: _key([r[cols.index(c)] for c in sort_cols]))
    assert len(a) == len(b), f"row count {len(a)} != expected {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            assert _close(x, y, rel, abs_tol), f"column {c}: {x!r} != {y!r}\n row {ra}\n ref {rb}"
