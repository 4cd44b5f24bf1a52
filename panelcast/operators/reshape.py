"""Wide-to-long reshaping.

A wide extract holds one column per measure family and period (``md_aug19``).  Decoding the
column names is schema work done once; the reshape itself is a single ``inline`` generator over
an array of per-period structs, so it runs inside the scan's stage with no join and no shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.dates import period_from_label


def month_range(start: dt.date, end: dt.date, step_months: int = 1) -> list[dt.date]:
    """Month starts from ``start`` to ``end``, both included."""
    out, y, m = [], start.year, start.month
    while dt.date(y, m, 1) <= end:
        out.append(dt.date(y, m, 1))
        m += step_months
        y, m = y + (m - 1) // 12, (m - 1) % 12 + 1
    return out


def decode_columns(df: DataFrame) -> dict[str, tuple[str, dt.date]]:
    """Maps each wide column name to its (family, period)."""
    out = {}
    for name in df.columns:
        decoded = period_from_label(name)
        if decoded is not None:
            out[name] = decoded
    return out


def family_columns(df: DataFrame, family: str) -> dict[dt.date, str]:
    """The columns of one measure family, keyed by period."""
    return {period: name for name, (fam, period) in decode_columns(df).items() if fam == family}


def select_family(
    df: DataFrame, prefix: str, suffixes: Iterable[str] = ("",), keep: Sequence[str] = (), drop: bool = False
) -> DataFrame:
    """Keeps (or drops) the columns whose names start with ``prefix`` and end with one of ``suffixes``."""
    suffixes = tuple(suffixes)
    hits = [c for c in df.columns if c.startswith(prefix) and c.endswith(suffixes) and c not in keep]
    if drop:
        return df.drop(*hits)
    return df.select(*keep, *hits)


def prefix_columns(
    df: DataFrame, prefix: str, keep: Sequence[str] = (), drop: Sequence[str] = (), sort: bool = False
) -> DataFrame:
    """Prefixes every measure with its grain (``county_``, ``state_``, ``national_``).

    ``keep`` columns keep their names, ``drop`` columns are removed, and with ``sort`` the
    measures are ordered by name.
    """
    measures = [c for c in df.columns if c not in keep and c not in drop]
    if sort:
        measures = sorted(measures)
    return df.select(*keep, *[F.col(c).alias(prefix + c) for c in measures])


def narrow_types(df: DataFrame, casts: dict[str, str] | None = None, floats: bool = False) -> DataFrame:
    """One projection of casts: listed columns to their types, and with ``floats`` every double to float."""
    casts = dict(casts or {})
    if floats:
        for f in df.schema.fields:
            if f.dataType.typeName() == "double" and f.name not in casts:
                casts[f.name] = "float"
    return df.select(*[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in df.columns])


def _typed_null(df: DataFrame, sample_col: str | None, default: str = "double") -> Column:
    if sample_col is None:
        return F.lit(None).cast(default)
    return F.lit(None).cast(df.schema[sample_col].dataType)


def melt_family(
    df: DataFrame, keys: Sequence[str], family: str, time: str = "first_day_of_month", value: str = "value"
) -> DataFrame:
    """Unpivots one column family to ``(keys, period, value)``, one row per existing column, nulls kept."""
    cols = family_columns(df, family)
    structs = [
        F.struct(F.lit(period).alias(time), F.col(name).alias(value)) for period, name in sorted(cols.items())
    ]
    if not structs:
        raise ValueError(f"no column of family {family!r}")
    return df.select(*keys, F.inline(F.array(*structs)))


def wide_to_panel(
    df: DataFrame,
    keys: Sequence[str],
    families: Sequence[str],
    start: dt.date,
    end: dt.date,
    time: str = "first_day_of_month",
    names: Sequence[str] | None = None,
    carry: Sequence[str] = (),
    step_months: int = 1,
) -> DataFrame:
    """Lays several column families side by side on a calendar spine, one row per key and period.

    Every period from ``start`` to ``end`` is emitted for every input row; a period without a
    column, or with a null, gives null, and columns of periods outside the spine are ignored.
    ``carry`` columns are repeated on every row.  ``names`` renames the families in the output.
    """
    names = list(names or families)
    by_family = {fam: family_columns(df, fam) for fam in families}
    structs = []
    for period in month_range(start, end, step_months):
        fields = [F.lit(period).alias(time)]
        for fam, out_name in zip(families, names):
            col = by_family[fam].get(period)
            sample = next(iter(by_family[fam].values()), None)
            fields.append((F.col(col) if col else _typed_null(df, sample)).alias(out_name))
        structs.append(F.struct(*fields))
    return df.select(*keys, *carry, F.inline(F.array(*structs)))


def calendar_spine(
    keys_df: DataFrame, start: dt.date, end: dt.date, time: str = "first_day_of_month", step: str = "1 month"
) -> DataFrame:
    """Distinct keys crossed with every period start from ``start`` to ``end``, both ends included.

    The calendar is generated per key with ``sequence``, so no join is planned.
    """
    dates = F.sequence(F.lit(start), F.lit(end), F.expr(f"interval {step}"))
    return keys_df.distinct().select("*", F.explode(dates).alias(time))
