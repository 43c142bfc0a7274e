"""Helpers of the tests: the tables in DuckDB and row-by-row comparison."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

PROJECT_TABLES = ["passengers_labelled", "passengers_unlabelled", "manifest_lines", "search_space", "submissions",
                  "outcomes"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duck_for(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    return con


def _norm(value, places):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, places) + 0.0
    if hasattr(value, "tolist") and not isinstance(value, str):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, places)) for k, v in value.items()))
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None) if value.tzinfo is None else value.tz_convert("UTC").tz_localize(None)
    return value


def normalise_rows(pdf: pd.DataFrame, places: int = 6):
    rows = []
    for rec in pdf.itertuples(index=False, name=None):
        rows.append(tuple(_norm(v.item() if isinstance(v, np.generic) else v, places) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, places: int = 6):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = normalise_rows(actual, places), normalise_rows(expected, places)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    diffs = [(x, y) for x, y in zip(a, e) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
