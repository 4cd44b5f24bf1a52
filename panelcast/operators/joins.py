"""Covariate and attribute joins.

Join strategy is left to Catalyst and adaptive execution, which broadcast a side only once its
measured size is under ``spark.sql.autoBroadcastJoinThreshold``; tables that grow with the
number of series are never forced into a broadcast.

Yearly values are attached through the series keys alone: each key's few yearly rows travel as
one array, so a panel already hash-partitioned on its keys is joined without being shuffled
again, and only the small yearly table moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.panel import first_per_key
from panelcast.spec import DEFAULT_SPEC, PanelSpec


def join_covariates(panel: DataFrame, cov: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left equi-join of covariates on ``on``; rows without a match keep null covariates."""
    return panel.join(cov, list(on), "left")


def join_annual(
    panel: DataFrame,
    annual: DataFrame,
    keys: Sequence[str] = ("cfips",),
    lag_years: int = 0,
    time: str = "first_day_of_month",
    annual_time: str = "first_day_of_year",
) -> DataFrame:
    """Attaches the yearly values of ``year(time) - lag_years`` to each periodic row; nothing is carried forward.

    ``annual`` holds one row per key and year (a repeated key and year keeps one of its rows).
    """
    values = [c for c in annual.columns if c not in keys and c != annual_time]
    yearly = yearly_arrays(annual.withColumn("_year", F.year(annual_time)), keys, "_year", values)
    picked = value_of_year(F.col("_by_year"), F.year(time) - F.lit(lag_years))
    out = panel.join(yearly, list(keys), "left")
    return out.withColumns({v: picked[v] for v in values}).drop("_by_year")


def yearly_arrays(
    annual: DataFrame, keys: Sequence[str], year: str, values: Sequence[str], name: str = "_by_year"
) -> DataFrame:
    """One row per key holding its yearly values as an array of ``(year, values...)`` structs.

    Repeated (key, year) rows are collapsed first, so each array holds at most one entry per
    calendar year and its size is bounded by the calendar, never by the data volume.
    """
    once = annual.dropDuplicates([*keys, year])
    entries = once.select(*keys, F.struct(F.col(year).alias("year"), *[F.col(v) for v in values]).alias("_e"))
    return entries.groupBy(*keys).agg(F.collect_list("_e").alias(name))


def value_of_year(by_year: Column, year: Column) -> Column:
    """The entry of a :func:`yearly_arrays` array for ``year`` (a struct), or null."""
    return F.try_element_at(F.filter(by_year, lambda e: e["year"] == year), F.lit(1))


def attach_attributes(panel: DataFrame, dim: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Many-to-one lookup of per-key attributes; unknown keys give nulls."""
    return panel.join(dim, list(keys), "left")


def natural_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join on every column name the two frames share."""
    shared = [c for c in left.columns if c in right.columns]
    if not shared:
        raise ValueError("no shared columns to join on")
    return left.join(right, shared, "inner")


def restore_attributes(
    future: DataFrame,
    history: DataFrame,
    cols: Sequence[str] = ("county", "state"),
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Labels future rows with each series' first non-null attributes from the history.

    Series only in the future are dropped; a series with no future row keeps one row whose
    future columns are null.
    """
    labels = first_per_key(history, cols, spec)
    return labels.join(future, list(spec.keys), "left")


def restrict_to_keys(df: DataFrame, panel: DataFrame, keys: Sequence[str] = ("cfips",)) -> DataFrame:
    """Keeps rows whose key occurs in ``panel``, each row once however often its key occurs there."""
    return df.join(panel.select(*keys).distinct(), list(keys), "left_semi")


def join_wide_periods(
    panel: DataFrame,
    wide: DataFrame,
    keys: Sequence[str],
    families: Sequence[str],
    periods: Sequence,
    period_index,
    names: Sequence[str] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Attaches, to each panel row, the wide extract's value of each family for the row's own period.

    The wide extract has one row per key, so the join is on the keys alone: a panel already
    partitioned on its series keys keeps its partitioning and only the extract is exchanged.
    ``periods`` lists the calendar of the extract and ``period_index`` is a column giving the
    row's 0-based position in it; a period without a column, or outside the calendar, is null.

    The extract grows with the number of series and is always merged, never broadcast: the planner
    counts an array as a single element, so it takes the extract for a small part of its true size.
    """
    from panelcast.operators.reshape import family_columns

    names = list(names or families)
    arrays = {}
    for fam, out in zip(families, names):
        cols = family_columns(wide, fam)
        sample = next(iter(cols.values()))
        dtype = wide.schema[sample].dataType
        arrays[f"_arr_{out}"] = F.array(
            *[F.col(cols[p]).cast(dtype) if p in cols else F.lit(None).cast(dtype) for p in periods]
        )
    dim = wide.select(*keys, *carry, *[a.alias(n) for n, a in arrays.items()])
    joined = panel.join(dim.hint("merge"), list(keys), "left")
    idx = period_index
    inside = (idx >= 0) & (idx < len(periods))
    picked = {out: F.when(inside, F.try_element_at(F.col(f"_arr_{out}"), idx + 1)) for out in names}
    return joined.withColumns(picked).drop(*arrays.keys())
