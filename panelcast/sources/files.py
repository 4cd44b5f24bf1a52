"""File scans and sinks: headed CSV, Parquet, and the submission-style forecast export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Reads a headed CSV file; types are inferred unless a schema is given.

    A UTF-8 byte-order mark before the header is dropped by the CSV reader.
    """
    reader = spark.read.option("header", True).option("encoding", "UTF-8")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.select(*columns) if columns else df


def scan_labelled_csv(
    spark: SparkSession, path: str, columns: Sequence[str], is_label_row: Column
) -> DataFrame:
    """Reads chosen text columns of a CSV whose first data row repeats the header in words.

    The label row is dropped by a predicate on its values, never by position, so a file split
    over many tasks (or several files stacked) loses exactly the label rows.
    """
    df = spark.read.option("header", True).csv(path).select(*columns)
    return df.where(~F.coalesce(is_label_row, F.lit(False)))


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def sink_parquet(df: DataFrame, path: str) -> None:
    """Writes ``df`` as Parquet, replacing any earlier copy; a rerun gives the same table."""
    df.write.mode("overwrite").parquet(path)


def sink_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Writes ``df`` as headed CSV part files, replacing any earlier copy."""
    out = df.select(*columns) if columns else df
    out.write.mode("overwrite").option("header", True).csv(path)


def read_saved_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Reads back a table written by :func:`sink_csv`."""
    return spark.read.option("header", True).schema(schema).csv(path)


def export_forecast(
    pred: DataFrame,
    path: str,
    id_col: str = "row_id",
    target: str = "microbusiness_density",
    prediction: str = "prediction",
) -> DataFrame:
    """Writes ``(id, prediction named after the target)`` as a headed CSV and returns that frame."""
    out = pred.select(F.col(id_col), F.col(prediction).alias(target))
    sink_csv(out, path)
    return out
