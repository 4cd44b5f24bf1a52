"""Comparison helpers for the tests."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool):
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, int):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.6g}")
    if hasattr(v, "isoformat"):
        return str(v)[:10]
    return v


def sorted_rows(pdf: pd.DataFrame) -> list[tuple]:
    """Rows as tuples of normalised values (doubles to six significant digits, dates as text), sorted."""
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame) -> None:
    assert list(got.columns) == list(want.columns)
    a, b = sorted_rows(got), sorted_rows(want)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x == y
