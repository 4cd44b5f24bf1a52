"""Profiling and review tables: data quality, gaps, value counts, summaries, quantiles, a kernel
density curve and the forecast overlay used to review a fold."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.dates import months_between_starts
from panelcast.operators import folds as fo
from panelcast.operators import reshape as rs
from panelcast.operators.aggregates import (
    approx_quantiles, distance_of, exact_medians, median_of, running_counts, telling_values, value_counts,
)
from panelcast.operators.joins import join_annual
from panelcast.operators.panel import filter_period
from panelcast.plans import backtests as bt
from panelcast.plans.features import feature_frame
from panelcast.plans.inputs import panel, population
from panelcast.plans.models import GBT_FEATURES
from panelcast.session import output_path, stored
from panelcast.sources.files import sink_parquet
from panelcast.sources.tables import read_actuals, read_table


class ConflictingRowsError(ValueError):
    """A row_id maps to rows that differ."""


def quality_stats(df: DataFrame, table: str) -> DataFrame:
    return df.agg(
        F.lit(table).alias("table"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("row_id").alias("distinct_row_ids"),
        F.count(F.when(F.col("microbusiness_density").isNull(), 1)).alias("null_density"),
        F.count(F.when(F.col("active").isNull(), 1)).alias("null_active"),
        F.count(F.when(F.col("active") == 0, 1)).alias("zero_active"),
        F.count_distinct("cfips").alias("counties"),
        F.min("first_day_of_month").alias("first_month"),
        F.max("first_day_of_month").alias("last_month"),
    ).withColumn("repeated_rows", F.col("rows") - F.col("distinct_row_ids"))


def check_row_ids(df: DataFrame, table: str) -> None:
    """Fails when a row_id maps to rows that differ (repeats must be exact copies)."""
    clash = df.dropDuplicates().groupBy("row_id").count().where(F.col("count") > 1).take(1)
    if clash:
        raise ConflictingRowsError(f"{table}: row_id {clash[0]['row_id']!r} maps to rows that differ")


def panel_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows, nulls, zeros, counties and month range of each actuals table."""
    out = None
    tables = ["density_history", "density_revealed"]
    check_row_ids(read_actuals(spark, data_dir, tables[0]).unionByName(read_actuals(spark, data_dir, tables[1])), " and ".join(tables))
    for table in tables:
        df = read_actuals(spark, data_dir, table)
        stats = quality_stats(df, table)
        out = stats if out is None else out.unionByName(stats)
    return out.select(
        "table", "rows", "distinct_row_ids", "repeated_rows", "null_density", "null_active", "zero_active",
        "counties", "first_month", "last_month",
    )


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties whose months between first and last observation are not all present."""
    per = panel(spark, data_dir).groupBy("cfips").agg(
        F.min("first_day_of_month").alias("first_month"),
        F.max("first_day_of_month").alias("last_month"),
        F.count_distinct("first_day_of_month").cast("int").alias("months_present"),
    )
    span = months_between_starts("last_month", "first_month") + 1
    return per.withColumn("months_missing", (span - F.col("months_present")).cast("int")).where(
        F.col("months_missing") > 0
    )


def industry_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each top-three-industries text occurs over all city months, most frequent first."""
    cells = rs.melt_family(read_table(spark, data_dir, "city_commerce_wide"), ["city_id"], "top3industries")
    return value_counts(cells, "value")


def state_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows per non-null state, largest first."""
    return value_counts(panel(spark, data_dir), "state", value="state", count="rows")


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, median, sample std, min and max of each column's non-null values, one row per column."""
    long = df.unpivot([], cols, "feature", "value").where(F.col("value").isNotNull())
    stats = long.groupBy("feature").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    stats = stats.join(exact_medians(long, "feature", "value"), "feature", "left")
    stats = stats.select("feature", "count", "mean", "median", "std", "min", "max")
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in cols], "feature string")
    out = names.join(stats, "feature", "left")
    return out.withColumn("count", F.coalesce("count", F.lit(0)))


def describe_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every census measure and year over counties."""
    census = read_table(spark, data_dir, "census_wide")
    cols = [f.name for f in census.schema.fields if f.name != "cfips" and f.dataType.typeName() in ("double", "float", "long", "integer")]
    return describe_columns(census.select(*[F.col(c).cast("double") for c in cols]), cols)


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the continuous features over panel rows: density, active count, month,
    year and every census measure and year of the row's county.

    Census values are attached per county, so each county's values count once per panel month,
    as the features are seen by a model trained on panel rows.
    """
    census = read_table(spark, data_dir, "census_wide")
    census_cols = [
        f.name for f in census.schema.fields if f.name != "cfips" and f.dataType.typeName() in ("double", "float", "long", "integer")
    ]
    rows = panel(spark, data_dir).select("cfips", "first_day_of_month", "microbusiness_density", "active")
    rows = rows.join(census, "cfips", "left")
    cols = ["microbusiness_density", "active", "month", "year", *census_cols]
    values = rows.select(
        F.col("microbusiness_density").cast("double").alias("microbusiness_density"),
        F.col("active").cast("double").alias("active"),
        F.month("first_day_of_month").cast("double").alias("month"),
        F.year("first_day_of_month").cast("double").alias("year"),
        *[F.col(c).cast("double").alias(c) for c in census_cols],
    )
    return describe_columns(values, cols)


LEARNED_UNTIL = dt.date(2022, 10, 1)


def feature_drift(spark: SparkSession, data_dir: str, learned_until: dt.date = LEARNED_UNTIL) -> DataFrame:
    """Every tree-model feature compared between the months learned from and the later ones; written.

    Per side: rows with and without a value, mean, exact median, sample std, least and greatest value.
    ``distance`` is the greatest gap between the two cumulative distributions.
    """
    features = [f for f in GBT_FEATURES if f != "cfips"]
    late = F.col("first_day_of_month") > F.lit(learned_until)
    rows = feature_frame(spark, data_dir).select(late.alias("late"), *(F.col(f).cast("double").alias(f) for f in features))
    rows = stored(rows, "drift-features")
    long = rows.unpivot(["late"], features, "feature", "value")
    sides = {"train": ~F.col("late"), "test": F.col("late")}
    stats, medians = [], []
    for side, inside in sides.items():
        value = F.when(inside, F.col("value"))
        stats += [
            F.count(value).alias(f"{side}_n"), F.count_if(inside & F.col("value").isNull()).alias(f"{side}_nulls"),
            F.avg(value).alias(f"{side}_mean"), F.stddev_samp(value).alias(f"{side}_std"),
            F.min(value).alias(f"{side}_min"), F.max(value).alias(f"{side}_max"),
        ]
        medians.append(median_of("value", side).alias(f"{side}_median"))
    counts = running_counts(telling_values(rows, features, "feature", "value", sides), "feature", "value", sides)
    compared = counts.groupBy("feature").agg(*medians, distance_of("train", "test").alias("distance"))
    columns = [f"{side}_{s}" for side in sides for s in ("n", "nulls", "mean", "median", "std", "min", "max")]
    out = long.groupBy("feature").agg(*stats).join(compared, "feature", "left").select("feature", *columns, "distance")
    path = output_path(spark, data_dir, "feature_drift")
    sink_parquet(out, path)
    return spark.read.parquet(path)


def approx_density_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of density across counties per month, each within 1/10000 of rank from exact."""
    return approx_quantiles(
        panel(spark, data_dir), ["first_day_of_month"], "microbusiness_density", [0.25, 0.5, 0.75], ["q25", "q50", "q75"]
    )


def kernel_density(df: DataFrame, col: str, points: int = 200, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density of ``col`` on an even grid of ``points`` from min - cut*b to max + cut*b,
    with bandwidth ``b = std * n^(-1/5)``.

    The four summary statistics are one aggregate row; the grid is then explode-joined to the
    values (pre-aggregated to distinct values with counts) and summed per grid point.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = values.agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n, s, lo, hi = stats["n"], stats["s"], stats["lo"], stats["hi"]
    spark = df.sparkSession
    if not n or s is None or s == 0:
        return spark.createDataFrame([], "point int, x double, density double")
    b = s * n ** (-0.2)
    start, stop = lo - cut * b, hi + cut * b
    step = (stop - start) / (points - 1)
    grid = F.array(*[F.struct(F.lit(i).alias("point"), F.lit(start + i * step).alias("x")) for i in range(points)])
    distinct = values.groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    pairs = distinct.select("v", "w", F.inline(grid))
    z = (F.col("x") - F.col("v")) / F.lit(b)
    kern = F.col("w") * F.exp(-z * z / 2)
    norm = 1.0 / (n * b * math.sqrt(2 * math.pi))
    return pairs.groupBy("point", "x").agg((F.sum(kern) * F.lit(norm)).alias("density")).select(
        F.col("point").cast("int"), "x", "density"
    )


def kernel_densities(df: DataFrame, by: str, col: str, points: int = 200, cut: float = 3.0, bins: int = 20) -> DataFrame:
    """One Gaussian kernel density curve per group, on an even grid from min - cut*b to max + cut*b,
    with bandwidth ``b = std * n^(-1/5)`` of the group's own.

    Values are first counted into bins of b/``bins``, so the work after that first aggregate depends
    on the spread of the values and not on their number.  A bin stands at the mean of its
    values and adds to the grid points within 7 bandwidths.  With 20 bins a curve is off by less than a thousandth of its highest point.  Groups
    with fewer than two distinct values, and null groups and values, have no curve.
    """
    values = df.select(by, F.col(col).cast("double").alias("v")).where(F.col(by).isNotNull() & F.col("v").isNotNull())
    stats = values.groupBy(by).agg(
        F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"), F.stddev_samp("v").alias("s")
    ).where("lo < hi")
    stats = stats.withColumn("b", F.col("s") * F.pow("n", F.lit(-0.2))).withColumn("start", F.col("lo") - cut * F.col("b"))
    stats = stats.withColumn("step", (F.col("hi") + cut * F.col("b") - F.col("start")) / (points - 1))
    width = F.col("b") / bins
    binned = values.join(stats.select(by, "lo", "b"), by).withColumn("bin", F.floor((F.col("v") - F.col("lo")) / width))
    counts = binned.groupBy(by, "bin").agg(F.count("v").alias("count"), F.avg("v").alias("middle")).join(stats, by)
    place = lambda x: ((x - F.col("start")) / F.col("step")).cast("int")
    first = F.greatest(place(F.col("middle") - 7 * F.col("b")), F.lit(0))
    last = F.least(place(F.col("middle") + 7 * F.col("b")) + 1, F.lit(points - 1))
    near = counts.withColumn("point", F.explode(F.sequence(first, last)))
    x = F.col("start") + F.col("point") * F.col("step")
    z = (x - F.col("middle")) / F.col("b")
    kernel = F.col("count") * F.exp(-z * z / 2) / (F.col("n") * F.col("b") * math.sqrt(2 * math.pi))
    curve = near.groupBy(by, "point").agg(F.sum(kernel).alias("density"))
    grid = stats.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    return grid.join(curve, [by, "point"], "left").select(
        by, "point", x.alias("x"), F.coalesce("density", F.lit(0.0)).alias("density")
    )


def density_curves_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each state, a smooth curve of how density is distributed over its county months."""
    return kernel_densities(panel(spark, data_dir), "state", "microbusiness_density")


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density curve of 2021 broadband share on a 200-point grid."""
    return kernel_density(read_table(spark, data_dir, "census_wide"), "pct_bb_2021")


OVERLAY_START = dt.date(2021, 1, 1)


def forecast_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actuals, adults and the three baseline fold-1 forecasts per county and month, 2021-01 to 2022-05."""
    fold = fo.DEFAULT_FOLDS[0]
    start, end = OVERLAY_START, fo.add_months(fold.val_end, 1)
    rows = filter_period(panel(spark, data_dir), "first_day_of_month", start, end)
    rows = rows.select("cfips", "first_day_of_month", F.col("microbusiness_density").alias("actual"))
    pop = population(spark, data_dir).select("cfips", "first_day_of_year", F.col("S0101_C01_026E").alias("adults"))
    rows = join_annual(rows, pop, ["cfips"], lag_years=2)
    preds = bt._variants(spark, data_dir, [fold]).select(
        "cfips", "first_day_of_month", "last_value", "rebased", "trend_weighted"
    )
    return rows.join(preds, ["cfips", "first_day_of_month"], "left").select(
        "cfips", "first_day_of_month", "actual", "adults", "last_value", "rebased", "trend_weighted"
    )
