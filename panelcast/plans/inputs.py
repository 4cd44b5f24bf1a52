"""Prepared inputs shared by several jobs: the panel, the population lookup and the fold table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.keys import digits_to_long, key_from_geo_id
from panelcast.operators.forecasters import population_lookup
from panelcast.operators.joins import restrict_to_keys
from panelcast.operators.panel import load_panel
from panelcast.sources.tables import read_table
from panelcast.spec import DEFAULT_SPEC

PANEL_COLUMNS = ["row_id", "cfips", "county", "state", "first_day_of_month", "microbusiness_density", "active"]


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """density_history plus density_revealed, each row once, hash-partitioned on the county."""
    return load_panel(spark, data_dir, DEFAULT_SPEC)


def population(spark: SparkSession, data_dir: str, restrict: DataFrame | None = None) -> DataFrame:
    """Adults per county and vintage: ``S0101_C01_026E`` (long), ``cfips``, ``first_day_of_year``.

    Label rows are dropped by value: only digit-only counts are kept.  Repeated rows count once.
    With ``restrict``, only counties occurring in that frame are kept.
    """
    raw = read_table(spark, data_dir, "population_vintages")
    pop = raw.select(
        digits_to_long("S0101_C01_026E").alias("S0101_C01_026E"),
        key_from_geo_id("GEO_ID").alias("cfips"),
        F.make_date("vintage_year", F.lit(1), F.lit(1)).alias("first_day_of_year"),
    ).where(F.col("S0101_C01_026E").isNotNull() & F.col("cfips").isNotNull())
    if restrict is not None:
        pop = restrict_to_keys(pop, restrict, ["cfips"])
    return pop.dropDuplicates(["cfips", "first_day_of_year"])


def population_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(cfips, year, adults)`` for rebasing per-capita forecasts."""
    pop = population(spark, data_dir).withColumnRenamed("S0101_C01_026E", "adults")
    return population_lookup(pop)
