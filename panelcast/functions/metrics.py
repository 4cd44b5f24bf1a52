"""Per-row error terms; the scores are their means over a group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def smape_term(actual: Column | str, pred: Column | str) -> Column:
    """``2|p - a| / (|a| + |p|)``, between 0 and 2; a 0/0 term is 0 and still counts."""
    a, p = _c(actual), _c(pred)
    denom = F.abs(a) + F.abs(p)
    return F.when(denom == 0, F.lit(0.0)).otherwise(F.lit(2.0) * F.abs(p - a) / denom)


def squared_error(actual: Column | str, pred: Column | str) -> Column:
    d = _c(pred) - _c(actual)
    return d * d


def abs_error(actual: Column | str, pred: Column | str) -> Column:
    return F.abs(_c(pred) - _c(actual))
