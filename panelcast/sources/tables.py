"""Declared schemas of the input tables and readers that apply them.

Reading with a declared schema skips inference and fails fast when a delivery changes shape.
Wide extracts carry one column per measure and period, so they are read with the schema stored
in their Parquet footer and reshaped afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelcast.session import table_path

# Actuals: one row per county and month, as delivered and as revealed later.
ACTUALS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.StringType()),
        T.StructField("cfips", T.LongType()),
        T.StructField("county", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("first_day_of_month", T.DateType()),
        T.StructField("microbusiness_density", T.DoubleType()),
        T.StructField("active", T.LongType()),
    ]
)

# Rows to predict.
FORECAST_FRAME_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.StringType()),
        T.StructField("cfips", T.LongType()),
        T.StructField("first_day_of_month", T.DateType()),
    ]
)

# Yearly adult-population extracts, stacked; the value is text because each extract repeats
# its label row.
POPULATION_SCHEMA = T.StructType(
    [
        T.StructField("GEO_ID", T.StringType()),
        T.StructField("NAME", T.StringType()),
        T.StructField("S0101_C01_026E", T.StringType()),
        T.StructField("vintage_year", T.IntegerType()),
    ]
)

ACTIVITY_MEASURES = ["MAI_composite", "engagement", "participation", "infrastructure"]

ACTIVITY_COUNTY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("cfips", T.LongType()),
        T.StructField("county_name", T.StringType()),
        T.StructField("total_pop_20", T.LongType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in ACTIVITY_MEASURES]
)

ACTIVITY_NATIONAL_SCHEMA = T.StructType(
    [T.StructField("date", T.StringType())] + [T.StructField(m, T.DoubleType()) for m in ACTIVITY_MEASURES]
)

DECLARED = {
    "density_history": ACTUALS_SCHEMA,
    "density_revealed": ACTUALS_SCHEMA,
    "forecast_frame": FORECAST_FRAME_SCHEMA,
    "population_vintages": POPULATION_SCHEMA,
    "activity_index_county": ACTIVITY_COUNTY_SCHEMA,
    "activity_index_national": ACTIVITY_NATIONAL_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads table ``name`` from ``data_dir``, with its declared schema when it has one."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(data_dir, name))


def read_actuals(spark: SparkSession, data_dir: str, name: str = "density_history") -> DataFrame:
    """Reads one actuals table with the declared actuals schema."""
    return spark.read.schema(ACTUALS_SCHEMA).parquet(table_path(data_dir, name))


def read_forecast_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(FORECAST_FRAME_SCHEMA).parquet(table_path(data_dir, "forecast_frame"))
