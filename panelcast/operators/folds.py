"""Expanding-window backtest folds.

A fold is a parameter, not data: its training months run from a fixed start to the *origin*,
and it is scored ``gap + 1`` to ``gap + length`` months after the origin.  Folds are expanded
onto the panel with an ``inline`` generator over a literal array, so assigning rows to folds is
a per-row projection with no join; ``fold`` then becomes an ordinary grouping column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.dates import months_between_starts
from panelcast.spec import DEFAULT_SPEC, PanelSpec


def add_months(d: dt.date, n: int) -> dt.date:
    m = d.year * 12 + d.month - 1 + n
    return dt.date(m // 12, m % 12 + 1, 1)


@dataclass(frozen=True)
class Fold:
    fold: int
    train_start: dt.date
    origin: dt.date
    gap: int = 2
    length: int = 3

    @property
    def val_start(self) -> dt.date:
        return add_months(self.origin, self.gap + 1)

    @property
    def val_end(self) -> dt.date:
        return add_months(self.origin, self.gap + self.length)


# Origins (last training month) of the eleven standard folds: eight monthly origins, then three
# that cross a new year; the last repeats the first.
DEFAULT_ORIGINS = [
    dt.date(2021, 12, 1),
    dt.date(2022, 1, 1),
    dt.date(2022, 2, 1),
    dt.date(2022, 3, 1),
    dt.date(2022, 4, 1),
    dt.date(2022, 5, 1),
    dt.date(2022, 6, 1),
    dt.date(2022, 7, 1),
    dt.date(2019, 12, 1),
    dt.date(2020, 12, 1),
    dt.date(2021, 12, 1),
]
DEFAULT_TRAIN_START = dt.date(2019, 8, 1)


def rolling_folds(
    origins: Sequence[dt.date] = tuple(DEFAULT_ORIGINS),
    train_start: dt.date = DEFAULT_TRAIN_START,
    gap: int = 2,
    length: int = 3,
) -> list[Fold]:
    """Fold specs numbered from 1, one per origin."""
    return [Fold(i + 1, train_start, o, gap, length) for i, o in enumerate(origins)]


DEFAULT_FOLDS = rolling_folds()
MONTHLY_FOLDS = [f for f in DEFAULT_FOLDS if f.fold <= 8]


def fold_specs(spark: SparkSession, folds: Sequence[Fold] = tuple(DEFAULT_FOLDS)) -> DataFrame:
    """The fold parameters as a small table, built from literals inside the JVM."""
    rows = F.array(
        *[
            F.struct(
                F.lit(f.fold).cast("int").alias("fold"),
                F.lit(f.train_start).alias("train_start"),
                F.lit(f.origin).alias("origin"),
                F.lit(f.val_start).alias("val_start"),
                F.lit(f.val_end).alias("val_end"),
            )
            for f in folds
        ]
    )
    return spark.range(1).select(F.inline(rows))


def assign_folds(df: DataFrame, folds: Sequence[Fold] = tuple(DEFAULT_FOLDS), time: str = "first_day_of_month", prefix: str = "fold") -> DataFrame:
    """Adds one column per fold: 1 on validation months, 0 on training months, null otherwise.

    Validation wins where the two ranges overlap.
    """
    t = F.col(time)
    cols = {}
    for f in folds:
        cols[f"{prefix}{f.fold}"] = (
            F.when(t.between(F.lit(f.val_start), F.lit(f.val_end)), F.lit(1))
            .when(t.between(F.lit(f.train_start), F.lit(f.origin)), F.lit(0))
            .cast("int")
        )
    return df.withColumns(cols)


def _fold_array(folds: Sequence[Fold], t):
    """One struct per fold holding its parameters and whether the row at time ``t`` belongs to it.

    Membership is a plain column expression, so the filter that keeps a row's folds reads only a
    struct field and no column from outside its lambda.
    """
    return F.array(
        *[
            F.struct(
                F.lit(f.fold).alias("fold"),
                F.lit(f.origin).alias("origin"),
                F.lit(f.val_start).alias("_val_start"),
                F.lit(f.val_end).alias("_val_end"),
                (t.between(F.lit(f.train_start), F.lit(f.origin)) | t.between(F.lit(f.val_start), F.lit(f.val_end))).alias(
                    "_member"
                ),
            )
            for f in folds
        ]
    )


def split_folds(
    df: DataFrame,
    folds: Sequence[Fold] = tuple(DEFAULT_FOLDS),
    spec: PanelSpec = DEFAULT_SPEC,
    keep_origin: bool = False,
    borrow_empty: bool = False,
) -> DataFrame:
    """One row per fold and panel row in that fold's training or validation months.

    Adds ``fold``, ``role`` ('train' or 'validation') and ``horizon``, the months from the origin
    (3 to 5 on validation rows by default, 0 or less on training rows).  Validation wins an
    overlap.  Rows in neither role are absent for that fold.  With ``borrow_empty``, a fold
    without validation rows validates on its training rows (see :func:`borrow_empty_validation`).
    """
    t = F.col(spec.time)
    out = df.select("*", F.inline(F.filter(_fold_array(folds, t), lambda f: f["_member"])))
    role = F.when(t.between(F.col("_val_start"), F.col("_val_end")), F.lit("validation")).otherwise(F.lit("train"))
    out = out.withColumns(
        {"role": role, "horizon": months_between_starts(t, F.col("origin")).cast("int")}
    ).drop("_val_start", "_val_end", "_member")
    out = out if keep_origin else out.drop("origin")
    return borrow_empty_validation(out) if borrow_empty else out


def validation_split(df: DataFrame, folds: Sequence[Fold] = tuple(DEFAULT_FOLDS), spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The validation rows of :func:`split_folds` alone: each row once per fold whose validation
    months contain it (at most ``length`` folds), with ``fold``, ``origin`` and ``horizon``.

    Training rows are never generated, so this costs a few copies of the validation months
    rather than one copy of the panel per fold.
    """
    t = F.col(spec.time)
    array = F.array(
        *[
            F.struct(
                F.lit(f.fold).alias("fold"),
                F.lit(f.origin).alias("origin"),
                t.between(F.lit(f.val_start), F.lit(f.val_end)).alias("_keep"),
            )
            for f in folds
        ]
    )
    out = df.select("*", F.inline(F.filter(array, lambda f: f["_keep"]))).drop("_keep")
    return out.withColumn("horizon", months_between_starts(t, F.col("origin")).cast("int"))


def borrow_empty_validation(split: DataFrame) -> DataFrame:
    """Opt-in: a fold with no validation rows validates on its training rows instead.

    Which folds have validation rows is a grouped count with one row per fold, so the join
    that uses it is bounded by the number of folds.
    """
    with_val = split.where(F.col("role") == "validation").groupBy("fold").agg(F.lit(1).alias("_v"))
    borrowed = (
        split.join(F.broadcast(with_val), "fold", "left_anti")
        .where(F.col("role") == "train")
        .withColumn("role", F.lit("validation"))
    )
    return split.unionByName(borrowed)


def fold_summary(split: DataFrame, time: str = "first_day_of_month") -> DataFrame:
    """First month, last month and row count per fold and role."""
    return split.groupBy("fold", "role").agg(
        F.min(time).alias("first_month"), F.max(time).alias("last_month"), F.count(F.lit(1)).alias("rows")
    )


def fold_ranges(df: DataFrame, folds: Sequence[Fold] = tuple(DEFAULT_FOLDS), time: str = "first_day_of_month") -> DataFrame:
    """The result of :func:`fold_summary` computed straight from the panel rows.

    Each fold and role is a conditional minimum, maximum and count in one aggregation, merged
    map-side, so no row is copied per fold; the single result row is then laid out as one row
    per fold and role (roles without rows are absent).
    """
    t = F.col(time)
    aggs, entries = [], []
    for f in folds:
        for role, lo, hi in (("train", f.train_start, f.origin), ("validation", f.val_start, f.val_end)):
            inside = t.between(F.lit(lo), F.lit(hi))
            if role == "train":
                inside = inside & ~t.between(F.lit(f.val_start), F.lit(f.val_end))
            name = f"_{f.fold}_{role}"
            aggs += [
                F.min(F.when(inside, t)).alias(name + "_first"),
                F.max(F.when(inside, t)).alias(name + "_last"),
                F.count(F.when(inside, F.lit(1))).alias(name + "_rows"),
            ]
            entries.append(
                F.struct(
                    F.lit(f.fold).alias("fold"),
                    F.lit(role).alias("role"),
                    F.col(name + "_first").alias("first_month"),
                    F.col(name + "_last").alias("last_month"),
                    F.col(name + "_rows").alias("rows"),
                )
            )
    out = df.agg(*aggs).select(F.inline(F.array(*entries)))
    return out.where(F.col("rows") > 0)
