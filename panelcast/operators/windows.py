"""Per-series window features.

All of them share one window specification, partitioned by the series keys and ordered by time,
so a feature table of many lags plans a single exchange and a single sort.  ``lag_columns`` counts
rows, so a gap in the calendar is skipped over; ``month_lag_columns`` counts months and leaves it null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import checkpoint_root
from panelcast.spec import DEFAULT_SPEC, PanelSpec


def series_window(spec: PanelSpec = DEFAULT_SPEC):
    return Window.partitionBy(*spec.keys).orderBy(spec.time)


def lag_columns(cols: Sequence[str], lags: Sequence[int], spec: PanelSpec = DEFAULT_SPEC) -> dict:
    """``<col>_shift_<k>``: the value ``k`` rows earlier in the series, as double."""
    w = series_window(spec)
    return {f"{c}_shift_{k}": F.lag(F.col(c).cast("double"), k).over(w) for c in cols for k in lags}


def month_number(time: str) -> Column:
    """Months since year 0, so that months apart are a difference."""
    return F.year(time) * 12 + F.month(time)


def month_lag_columns(cols: Sequence[str], lags: Sequence[int], spec: PanelSpec = DEFAULT_SPEC) -> dict:
    """``<col>_months_<k>``: the value exactly ``k`` calendar months earlier, as double; null in a gap.

    Where a series has several rows in that month, the greatest value counts.
    """
    w = Window.partitionBy(*spec.keys).orderBy(month_number(spec.time))
    return {f"{c}_months_{k}": F.max(F.col(c).cast("double")).over(w.rangeBetween(-k, -k)) for c in cols for k in lags}


def lag_features(df: DataFrame, cols: Sequence[str], lags: Sequence[int], spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    return df.withColumns(lag_columns(cols, lags, spec))


def lagged_diff_columns(cols: Sequence[str], lag: int = 5, periods: int = 1, spec: PanelSpec = DEFAULT_SPEC) -> dict:
    """``<col>_shift_<lag>_diff_<periods>``: the value ``lag`` rows back minus the one ``lag + periods`` back."""
    w = series_window(spec)
    return {
        f"{c}_shift_{lag}_diff_{periods}": F.lag(F.col(c).cast("double"), lag).over(w)
        - F.lag(F.col(c).cast("double"), lag + periods).over(w)
        for c in cols
    }


def lagged_diff(df: DataFrame, cols: Sequence[str], lag: int = 5, periods: int = 1, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    return df.withColumns(lagged_diff_columns(cols, lag, periods, spec))


def series_position(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, name: str = "series_position") -> DataFrame:
    """Zero-based row counter within each series in time order."""
    return df.withColumn(name, (F.row_number().over(series_window(spec)) - 1).cast("int"))


def backfill(df: DataFrame, cols: Sequence[str], spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Fills each null with the series' next later non-null value; trailing nulls stay.

    This looks ahead in time, so never use it on rows a forecast will be scored on.
    """
    w = series_window(spec).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return df.withColumns({c: F.first(c, ignorenulls=True).over(w) for c in cols})


def minmax_per_key(
    df: DataFrame, cols: Sequence[str], spec: PanelSpec = DEFAULT_SPEC, fit_where=None, suffix: str = ""
) -> DataFrame:
    """``(x - min) / (max - min)`` with each series' own min and max; a constant series gives 0.

    ``fit_where`` limits the rows the min and max are taken from (for example training rows).
    """
    w = Window.partitionBy(*spec.keys)
    out = {}
    for c in cols:
        fit = F.col(c) if fit_where is None else F.when(fit_where, F.col(c))
        lo, hi = F.min(fit).over(w), F.max(fit).over(w)
        out[c + suffix] = F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(
            hi == lo, F.lit(0.0)
        ).otherwise((F.col(c) - lo) / (hi - lo))
    return df.withColumns(out)


def label_encode(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """The codes of a categorical column: each distinct non-null value and the number of distinct
    values that sort before it in code-point order (0 to k-1).

    Only the distinct values are ranked, by one distributed sort (:func:`global_rank`).
    """
    name = name or f"{col}_code"
    vocab = df.select(col).where(F.col(col).isNotNull()).distinct()
    return global_rank(vocab, [col], name).withColumn(name, F.col(name).cast("int"))


_POSITION_BITS = 33


def global_rank(df: DataFrame, order: Sequence[str], name: str = "_rank") -> DataFrame:
    """Adds each row's zero-based position in the order of ``order`` over the whole frame.

    One global sort ranks the rows without a single-partition window: range partitioning
    spreads the rows (even of one huge group) over many tasks, and the sorted rows are
    written to the checkpoint folder so every later step sees the same order.  A row's rank is
    its partition's offset plus its position inside the partition; the offsets come from
    per-partition counts, one row per partition, which are small enough to broadcast by
    construction.  Rows that tie in ``order`` get distinct, adjacent ranks.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    ordered = ordered.withColumns(
        {
            "_part": F.shiftright("_id", _POSITION_BITS),
            "_pos": F.col("_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
        }
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ranked = ordered.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, F.col("_off") + F.col("_pos")).drop("_id", "_part", "_pos", "_off")


def trend_flags(
    df: DataFrame,
    partition: Sequence[str],
    time: str,
    value: str,
    n: int = 5,
    include=None,
) -> DataFrame:
    """Adds ``trend`` ('up', 'down' or 'mixed') from the last ``n`` included rows of each partition.

    'up' if every consecutive difference is > 0, else 'down' if every one is < 0, else 'mixed'.
    A difference involving a null is neither, a tie gives 'mixed', a single row gives 'up'.
    ``include`` is a boolean column choosing the rows that take part (all rows if None); other
    rows are kept and get the trend of their partition.
    """
    inc = F.lit(True) if include is None else include
    w_desc = Window.partitionBy(*partition).orderBy(inc.desc(), F.col(time).desc())
    w_all = Window.partitionBy(*partition)
    rn = F.row_number().over(w_desc)
    prev_time = F.lead(F.when(inc, F.col(time)), 1).over(w_desc)
    prev_val = F.lead(F.col(value), 1).over(w_desc)
    step = F.col(value) - prev_val
    tmp = df.withColumns(
        {
            "_is_step": inc & (rn <= n - 1) & prev_time.isNotNull(),
            "_step": step,
        }
    )
    is_step = F.col("_is_step")
    all_up = F.min(F.when(is_step, F.coalesce(F.col("_step") > 0, F.lit(False)))).over(w_all)
    all_down = F.min(F.when(is_step, F.coalesce(F.col("_step") < 0, F.lit(False)))).over(w_all)
    trend = (
        F.when(all_up.isNull() | all_up, F.lit("up"))
        .when(all_down, F.lit("down"))
        .otherwise(F.lit("mixed"))
    )
    return tmp.withColumn("trend", trend).drop("_is_step", "_step")
