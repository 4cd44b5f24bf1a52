"""Forecast ranges from how far a series moved in the past over equally many months.

A series is laid out once as an array with one place per calendar month, so the changes over any
horizon are a shift of that array against itself, and a forecast row costs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.windows import month_number
from panelcast.spec import DEFAULT_SPEC, PanelSpec


def monthly_paths(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per series with a value: ``path``, its values from the first to the last month that has
    one, null in a gap; ``origin``, that last month; and ``last_value``."""
    observed = df.where(F.col(spec.target).isNotNull())
    point = F.struct(month_number(spec.time).alias("month"), F.col(spec.target).alias("value"))
    series = observed.groupBy(*spec.keys).agg(
        F.sort_array(F.collect_list(point)).alias("_points"),
        F.max(spec.time).alias("origin"),
        F.max_by(spec.target, spec.time).alias("last_value"),
    )
    months = F.sequence(F.get("_points", F.lit(0))["month"], F.element_at("_points", -1)["month"])
    path = F.transform(months, lambda m: F.get(F.filter("_points", lambda p: p["month"] == m), F.lit(0))["value"])
    return series.withColumn("path", path).drop("_points")


def changes_over(path: Column, months: Column) -> Column:
    """The sorted changes between all places of ``path`` that lie ``months`` apart and have values."""
    pairs = F.greatest(F.size(path) - months, F.lit(0))
    changes = F.zip_with(F.slice(path, months + 1, pairs), F.slice(path, F.lit(1), pairs), lambda later, now: later - now)
    return F.sort_array(F.filter(changes, lambda c: c.isNotNull()))


def percentile_of(ordered: Column, percent: int) -> Column:
    """The percentile of a sorted array, interpolated between neighbours; null for an empty one."""
    place = (F.size(ordered) - 1) * percent
    below = F.get(ordered, F.floor(place / 100).cast("int"))
    above = F.coalesce(F.get(ordered, (F.floor(place / 100) + 1).cast("int")), below)
    return below + (above - below) * (place % 100) / 100
