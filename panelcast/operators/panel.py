"""Building and slicing the panel: combining deliveries, de-duplication, per-series heads and tails.

A panel row is one series (the spec's keys) in one period.  De-duplication shuffles once on the
series keys, so every later per-series window, aggregate or grouped job finds its rows already
co-located and plans no further exchange.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.sources.tables import read_actuals
from panelcast.spec import DEFAULT_SPEC, PanelSpec


def append_observations(history: DataFrame, revealed: DataFrame) -> DataFrame:
    """Appends newly revealed rows to the history by column name, keeping every repeat."""
    return history.unionByName(revealed)


def dedup_rows(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per ``row_id``; rows sharing a ``row_id`` are copies, so any one is kept.

    The rows are hash-partitioned on the series keys once.  That serves the de-duplication as well
    as the later per-series windows, aggregates and grouped jobs without a further exchange.
    The partition count is the session's shuffle partitions, fixed rather than left to adaptive
    coalescing: later operators multiply the rows (one copy per backtest fold, per candidate
    multiplier) after this exchange, so its input size understates the work per partition.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartition(parts, *spec.keys).dropDuplicates([*spec.keys, spec.row_id])


def load_panel(
    spark: SparkSession,
    data_dir: str,
    spec: PanelSpec = DEFAULT_SPEC,
    history: str = "density_history",
    revealed: str = "density_revealed",
) -> DataFrame:
    """The delivered history plus the later revealed actuals, each row once."""
    both = append_observations(read_actuals(spark, data_dir, history), read_actuals(spark, data_dir, revealed))
    return dedup_rows(both, spec)


def sort_panel(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows ordered by series keys, then time: a global range-partitioned sort.

    Row order carries no meaning inside the jobs, which order explicitly in their windows, so
    this belongs only in front of a sink whose readers expect ordered files.
    """
    return df.orderBy(*spec.keys, spec.time)


def filter_period(df: DataFrame, time: str, start, end=None) -> DataFrame:
    """Rows with ``start <= time < end`` (no upper bound when ``end`` is None).

    A plain predicate on the time column, so Parquet scans receive it as a pushed filter.
    """
    cond = F.col(time) >= F.lit(start)
    if end is not None:
        cond = cond & (F.col(time) < F.lit(end))
    return df.where(cond)


def assign_where(df: DataFrame, name: str, cond, value) -> DataFrame:
    """Sets column ``name`` to ``value`` on rows where ``cond`` holds; other rows keep their value
    (or null for a new column).  A null ``cond`` counts as false."""
    v = value if hasattr(value, "alias") else F.lit(value)
    old = F.col(name) if name in df.columns else F.lit(None)
    return df.withColumn(name, F.when(F.coalesce(cond, F.lit(False)), v).otherwise(old))


def first_per_key(df: DataFrame, cols: Sequence[str], spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Each column's first non-null value per series, chosen separately for each column."""
    return df.groupBy(*spec.keys).agg(
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col(spec.time))).alias(c) for c in cols]
    )


def last_per_key(
    df: DataFrame,
    col: str | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
    skip_nulls: bool = True,
    value_name: str = "last_value",
    time_name: str = "last_month",
) -> DataFrame:
    """Each series' last value and its period; trailing nulls are skipped unless ``skip_nulls`` is off."""
    col = col or spec.target
    t = F.col(spec.time)
    order = F.when(F.col(col).isNotNull(), t) if skip_nulls else t
    return df.groupBy(*spec.keys).agg(F.max(order).alias(time_name), F.max_by(col, order).alias(value_name))


def tail_per_key(df: DataFrame, n: int, spec: PanelSpec = DEFAULT_SPEC, rank: str = "rank") -> DataFrame:
    """The ``n`` latest rows of each series; ``rank`` is 1 for the latest."""
    w = Window.partitionBy(*spec.keys).orderBy(F.col(spec.time).desc())
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def distinct_keys(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, by: str | None = None) -> DataFrame:
    """Exact counts of distinct series and of rows, per ``by`` value and in total.

    The total row has a null ``by``; rows whose ``by`` is null count only in the total.
    """
    key = F.col(spec.keys[0]) if len(spec.keys) == 1 else F.struct(*spec.keys)
    if by is None:
        return df.agg(F.count_distinct(key).alias("counties"), F.count(F.lit(1)).alias("rows"))
    out = df.rollup(by).agg(
        F.count_distinct(key).alias("counties"),
        F.count(F.lit(1)).alias("rows"),
        F.grouping(by).alias("_total"),
    )
    return out.where((F.col("_total") == 1) | F.col(by).isNotNull()).drop("_total")


def stack_vintages(frames: dict[int, DataFrame], column: str = "first_day_of_year") -> DataFrame:
    """Stamps each yearly extract with 1 January of its year and stacks them by column name."""
    out = None
    for year, df in sorted(frames.items()):
        stamped = df.withColumn(column, F.make_date(F.lit(year), F.lit(1), F.lit(1)))
        out = stamped if out is None else out.unionByName(stamped)
    if out is None:
        raise ValueError("no extracts to stack")
    return out


def extend_with_future(
    history: DataFrame, future: DataFrame, n: int = 6, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Appends each series' ``n`` latest future rows, with null measures, to the history."""
    tail = tail_per_key(future, n, spec).drop("rank")
    return history.unionByName(tail, allowMissingColumns=True)


def fill_from_delivery(
    panel: DataFrame,
    other: DataFrame,
    measures: Sequence[str],
    labels: Sequence[str],
    sources: tuple[str, str],
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Completes a panel from a second delivery of its measures, without touching what it has.

    One row per series and period that has a panel row or a value in ``other``; repeated rows count
    once.  Each measure is the panel's, or where that is null the other's, and ``<measure>_source``
    names the delivery (null if both lack it).  Panel rows keep their labels.  An added row takes its
    series' first non-null panel labels, or those of ``other`` for a series that the panel lacks.
    Both deliveries are stacked and shuffled once, by series.
    """
    by = [*spec.keys, spec.time]
    ours = panel.select(*by, F.struct(spec.row_id, *labels, *measures).alias("_ours"))
    filled = reduce(Column.__or__, (F.col(m).isNotNull() for m in measures))
    theirs = other.where(filled).select(*by, F.struct(*labels, *measures).alias("_theirs"))
    parts = int(panel.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    both = ours.unionByName(theirs, allowMissingColumns=True).repartition(parts, *spec.keys)
    rows = both.groupBy(*by).agg(F.max("_ours").alias("_ours"), F.max("_theirs").alias("_theirs"))
    series = Window.partitionBy(*spec.keys).orderBy(spec.time).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = {f"_{c}": F.first(f"_ours.{c}", ignorenulls=True).over(series) for c in labels}
    ours, theirs = F.col("_ours"), F.col("_theirs")
    source = lambda m: F.when(ours[m].isNotNull(), sources[0]).when(theirs[m].isNotNull(), sources[1])
    return rows.withColumns(known).select(
        F.coalesce(ours[spec.row_id], F.concat_ws("_", *by)).alias(spec.row_id),
        *by,
        *(F.when(ours.isNotNull(), ours[c]).otherwise(F.coalesce(f"_{c}", theirs[c])).alias(c) for c in labels),
        *(F.coalesce(ours[m], theirs[m]).alias(m) for m in measures),
        *(source(m).alias(f"{m}_source") for m in measures),
    )
