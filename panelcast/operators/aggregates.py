"""Grouped statistics.  Every aggregate here is algebraic or a mergeable sketch, so Spark combines
partial results map-side and a hot group never lands whole on one task; exact medians, which no
mergeable aggregate gives, come from running counts over one distributed sort of the distinct values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import stored


def rollup_stats(
    df: DataFrame, by: Sequence[str], measures: Sequence[str], prefix: str = ""
) -> DataFrame:
    """Mean, sample std, min, max and sum of each measure per group, named ``<prefix><m>_<stat>``.

    Null group keys are dropped; an all-null group sums to 0; std needs two values.
    """
    aggs: list[Column] = []
    for m in measures:
        aggs += [
            F.avg(m).alias(f"{prefix}{m}_mean"),
            F.stddev_samp(m).alias(f"{prefix}{m}_std"),
            F.min(m).alias(f"{prefix}{m}_min"),
            F.max(m).alias(f"{prefix}{m}_max"),
            F.coalesce(F.sum(m), F.lit(0.0)).alias(f"{prefix}{m}_sum"),
        ]
    keep = F.lit(True)
    for b in by:
        keep = keep & F.col(b).isNotNull()
    return df.where(keep).groupBy(*by).agg(*aggs)


def weighted_rollup(df: DataFrame, by: Sequence[str], rate: str, weight: str, per: float = 100.0) -> DataFrame:
    """Adds up a rate per ``per`` units of ``weight`` from the members of each group.

    ``covered`` counts the rows with both values and ``missing`` the others.  Over the covered rows
    only: ``weight``, their sum; ``amount``, the sum of rate times weight over ``per``; and ``rate``,
    the group's own.  A group without covered rows has nulls there.
    """
    both = F.col(rate).isNotNull() & F.col(weight).isNotNull()
    amount = F.col(rate) * F.col(weight) / per
    out = df.groupBy(*by).agg(
        F.count(F.when(both, 1)).alias("covered"), F.count(F.when(~both, 1)).alias("missing"),
        F.sum(F.when(both, F.col(weight))).alias("weight"), F.sum(amount).alias("amount"),
    )
    return out.withColumn("rate", F.when(F.col("weight") != 0, per * F.col("amount") / F.col("weight")))


def indicator_summary(df: DataFrame, by: Sequence[str], flags: Sequence[str]) -> DataFrame:
    """Respondent count and the mean and sum of each 0/1 flag per group.

    Nulls are skipped: the mean is over answered flags (null if none), the sum is 0 if none.
    Rows with a null group key are dropped.
    """
    aggs = [F.count(F.lit(1)).alias("respondents")]
    for f in flags:
        aggs += [F.avg(f).alias(f"{f}_mean"), F.coalesce(F.sum(f), F.lit(0.0)).alias(f"{f}_sum")]
    keep = F.lit(True)
    for b in by:
        keep = keep & F.col(b).isNotNull()
    return df.where(keep).groupBy(*by).agg(*aggs)


def value_counts(df: DataFrame, col: str, value: str = "value", count: str = "count") -> DataFrame:
    """Frequency of each non-null value, most frequent first, ties by value."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias(value))
        .agg(F.count(F.lit(1)).alias(count))
        .orderBy(F.col(count).desc(), F.col(value).asc())
    )


def approx_quantiles(
    df: DataFrame, by: Sequence[str], col: str, probs: Sequence[float], names: Sequence[str], accuracy: int = 10000
) -> DataFrame:
    """Per-group quantiles from a mergeable sketch: each is an actual value whose rank is within
    ``1/accuracy`` of the count from the exact rank."""
    q = F.percentile_approx(col, list(probs), accuracy)
    out = df.where(F.col(col).isNotNull()).groupBy(*by).agg(F.count(col).alias("count"), q.alias("_q"))
    return out.select(*by, "count", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def running_counts(df: DataFrame, by: str, value: str, sides: dict[str, Column]) -> DataFrame:
    """One row per ``by`` group and distinct non-null value, in numbers of rows: for each side (a name and
    its condition), ``<side>_upto``, those with this value or a smaller one, and ``<side>_all``.

    Equal values are counted before anything is sorted.  One global sort then spreads the distinct
    values, even of one huge group, over many tasks; each adds up its own range, and the sums of the
    ranges before it, one row per range and group, complete the totals.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(by, value).agg(*(F.count_if(c).alias(s) for s, c in sides.items()))
    ranges = stored(counted.orderBy(by, value).withColumn("_range", F.spark_partition_id()), "running-counts")
    group = Window.partitionBy(by)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy(by, "_range").agg(*(F.sum(s).alias(s) for s in sides)).select(
        F.col(by).alias("_by"), F.col("_range").alias("_place"),
        *(F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_before") for s in sides),
        *(F.sum(s).over(group).alias(f"{s}_all") for s in sides),
    )
    within = Window.partitionBy(by, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranges.withColumns({f"{s}_within": F.sum(s).over(within) for s in sides})
    joined = summed.join(sums, F.col(by).eqNullSafe(F.col("_by")) & (F.col("_range") == F.col("_place")))
    upto = [(F.col(f"{s}_within") + F.col(f"{s}_before")).alias(f"{s}_upto") for s in sides]
    return joined.select(by, value, *upto, *(f"{s}_all" for s in sides))


def telling_values(df: DataFrame, cols: Sequence[str], by: str, value: str, sides: dict[str, Column], bins: int = 1000) -> DataFrame:
    """The values of ``cols`` in long rows, with few distinct ones but the same medians and distance of two sides.

    Each column is cut into bins with about equally many rows, and one small table counts every bin.
    A bin matters only if it holds a side's median, or if the sides' shares could differ by more inside it
    than they do at the end of some bin.  In all others the least value stands for every value, so that
    :func:`running_counts` neither shuffles nor sorts them singly.  Null values are left out.
    """
    # Adding zero turns a negative zero into the usual one, which equals it but would get another bin.
    df = df.withColumns({c: F.col(c) + F.lit(0.0) for c in cols})
    quantiles = df.approxQuantile(list(cols), [i / bins for i in range(1, bins)], 0.25 / bins)
    limits = [sorted({-math.inf, 0.0, math.inf, *found}) for found in quantiles]
    places = [f"_bin_{c}" for c in cols]
    binned = Bucketizer(splitsArray=limits, inputCols=list(cols), outputCols=places, handleInvalid="keep").transform(df)
    cells = F.array(*(F.struct(F.lit(c).alias(by), F.col(c).alias(value), F.col(p).alias("_bin")) for c, p in zip(cols, places)))
    others = [c for c in df.columns if c not in cols]
    long = binned.select(*others, F.inline(cells)).where(F.col(value).isNotNull())

    counts = long.groupBy(by, "_bin").agg(F.min(value).alias("_least"), *(F.count_if(c).alias(s) for s, c in sides.items()))
    column = Window.partitionBy(by)
    upto = column.orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumns({f"{s}_upto": F.sum(s).over(upto) for s in sides} | {f"{s}_all": F.sum(s).over(column) for s in sides})
    before = {s: F.col(f"{s}_upto") - F.col(s) for s in sides}
    share = lambda s, rows: F.try_divide(rows, F.col(f"{s}_all"))
    one, other = sides
    most = F.greatest(
        share(one, F.col(f"{one}_upto")) - share(other, before[other]), share(other, F.col(f"{other}_upto")) - share(one, before[one])
    )
    known = F.max(F.abs(share(one, F.col(f"{one}_upto")) - share(other, F.col(f"{other}_upto")))).over(column)
    matters = F.coalesce(most > known, F.lit(False))
    for s in sides:
        rows = F.col(f"{s}_all")
        matters |= (rows > 0) & (2 * before[s] <= rows) & (2 * F.col(f"{s}_upto") >= rows)
    # One row per column and bin, however many rows there are, so it is safe to broadcast.
    settled = counts.select(by, "_bin", F.when(~matters, F.col("_least")).alias("_least"))
    return long.join(F.broadcast(settled), [by, "_bin"]).select(*others, by, F.coalesce("_least", value).alias(value))


def median_of(value: str, side: str) -> Column:
    """Aggregate over :func:`running_counts`: a side's middle value, or the mean of its two middle ones."""
    twice, rows = 2 * F.col(f"{side}_upto"), F.col(f"{side}_all")
    return (F.min(F.when(twice >= rows, F.col(value))) + F.min(F.when(twice > rows, F.col(value)))) / 2


def distance_of(side: str, other: str) -> Column:
    """Aggregate over :func:`running_counts`: the greatest difference between two sides' shares of values
    up to any point, from 0 for equal distributions to 1 for separate ones; null if a side is empty."""
    share = lambda s: F.try_divide(F.col(f"{s}_upto"), F.col(f"{s}_all"))
    return F.max(F.abs(share(side) - share(other)))


def exact_medians(df: DataFrame, by: str, value: str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per ``by`` group; groups without values are absent."""
    return running_counts(df, by, value, {"rows": F.lit(True)}).groupBy(by).agg(median_of(value, "rows").alias(name))
