"""DuckDB views over the test tables, and comparison of results as multisets of rows.

The folder holding the ``sf*`` and ``odd`` table folders comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "visitor_events", "item_properties_1", "item_properties_2",
    "user_factors", "item_factors", "recommend_requests",
    "served_items", "served_feedback",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


_CONNECTIONS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    if folder not in _CONNECTIONS:
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
        _CONNECTIONS[folder] = con
    return _CONNECTIONS[folder]


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        kind = df[c].dtype.kind
        if kind == "M":
            df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
        elif kind in "iub":
            df[c] = df[c].astype("float64") if df[c].isna().any() else df[c].astype("int64")
        elif kind == "O":
            first = next((v for v in df[c] if v is not None and v is not pd.NA), None)
            if isinstance(first, (int, np.integer, bool)) and not isinstance(first, (list, np.ndarray)):
                df[c] = df[c].astype("Int64")
    return df


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-7, atol: float = 1e-9):
    """Equal as multisets of rows; doubles within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normalise(actual), _normalise(expected)
    floats = [c for c in a.columns if a[c].dtype.kind == "f" or e[c].dtype.kind == "f"]
    keys = [c for c in a.columns if c not in floats]
    for df in (a, e):
        for c in floats:
            df[c] = df[c].astype("float64")
            df["_r_" + c] = df[c].round(6)
    order = keys + ["_r_" + c for c in floats]
    a = a.sort_values(order, na_position="first").reset_index(drop=True)
    e = e.sort_values(order, na_position="first").reset_index(drop=True)
    for c in keys:
        x = a[c].astype(str).where(a[c].notna(), "<null>").values
        y = e[c].astype(str).where(e[c].notna(), "<null>").values
        bad = np.nonzero(x != y)[0]
        assert len(bad) == 0, f"column {c} differs at {bad[:5]}: {x[bad[:5]]} vs {y[bad[:5]]}"
    for c in floats:
        x, y = a[c].values, e[c].values
        ok = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
        bad = np.nonzero(~ok)[0]
        assert len(bad) == 0, f"column {c} differs at {bad[:5]}: {x[bad[:5]]} vs {y[bad[:5]]}"


def check_against_sql(spark, job, sql: str, folder: str, **kw):
    actual = job(spark, folder).toPandas()
    expected = duck(folder).execute(sql).df()
    assert_same(actual, expected, **kw)
    return actual
