"""Sinks round-trip exactly; CSV scans handle a byte-order mark and repeated label rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from panelcast.sources.files import (
    export_forecast,
    read_saved_csv,
    scan_csv,
    scan_labelled_csv,
    sink_csv,
    sink_parquet,
)
from panelcast.sources.tables import ACTUALS_SCHEMA, read_actuals


def test_parquet_sink_replaces_and_round_trips(spark, scratch_dir, sf001):
    df = read_actuals(spark, sf001)
    path = os.path.join(scratch_dir, "panel")
    sink_parquet(df.limit(5), path)
    sink_parquet(df, path)
    back = spark.read.parquet(path)
    assert back.schema == ACTUALS_SCHEMA
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_csv_sink_with_header_round_trips(spark, scratch_dir):
    df = spark.createDataFrame([(1, 1.005), (2, None)], "cfips long, multiplier double")
    path = os.path.join(scratch_dir, "multipliers")
    sink_csv(df, path)
    header = next(
        open(os.path.join(path, f)).readline().strip() for f in sorted(os.listdir(path)) if f.endswith(".csv")
        and os.path.getsize(os.path.join(path, f)) > 0
    )
    assert header == "cfips,multiplier"
    back = read_saved_csv(spark, path, "cfips long, multiplier double")
    assert sorted(back.collect()) == sorted(df.collect())


def test_forecast_export_names_the_prediction_after_the_target(spark, scratch_dir):
    pred = spark.createDataFrame([("1_2023-01-01", 3.5, 9)], "row_id string, prediction double, other int")
    out = export_forecast(pred, os.path.join(scratch_dir, "submission"))
    assert out.columns == ["row_id", "microbusiness_density"]


def test_csv_scan_drops_a_byte_order_mark(spark, scratch_dir):
    path = os.path.join(scratch_dir, "national.csv")
    with open(path, "w", encoding="utf-8-sig") as fh:
        fh.write("date,MAI_composite\n04/01/2020,100.0\n05/01/2020,101.5\n")
    df = scan_csv(spark, path)
    assert df.columns == ["date", "MAI_composite"]
    assert df.count() == 2


def test_labelled_csv_drops_label_rows_by_value(spark, scratch_dir):
    # Two stacked yearly extracts, each with a second header row of labels.
    path = os.path.join(scratch_dir, "population")
    os.makedirs(path)
    for year in (2019, 2020):
        with open(os.path.join(path, f"{year}.csv"), "w") as fh:
            fh.write("GEO_ID,NAME,S0101_C01_026E\n")
            fh.write("Geography,Geographic Area Name,Estimate!!Total\n")
            fh.write(f"0500000US01001,\"One County, Somewhere\",{1000 + year}\n")
    df = scan_labelled_csv(spark, path, ["GEO_ID", "S0101_C01_026E"], F.col("GEO_ID") == "Geography")
    assert sorted(r.S0101_C01_026E for r in df.collect()) == ["3019", "3020"]


def test_declared_schema_reads_dates_as_dates(spark, sf001):
    df = read_actuals(spark, sf001)
    assert isinstance(df.select("first_day_of_month").first()[0], dt.date)
