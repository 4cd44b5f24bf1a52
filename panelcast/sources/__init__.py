"""Readers and writers: declared table schemas, Parquet and CSV scans, sinks and forecast export."""

from panelcast.sources.tables import (
    ACTUALS_SCHEMA,
    FORECAST_FRAME_SCHEMA,
    POPULATION_SCHEMA,
    read_actuals,
    read_forecast_frame,
    read_table,
)
from panelcast.sources.files import (
    export_forecast,
    read_saved_csv,
    scan_csv,
    scan_labelled_csv,
    scan_parquet,
    sink_csv,
    sink_parquet,
)

__all__ = [
    "ACTUALS_SCHEMA",
    "FORECAST_FRAME_SCHEMA",
    "POPULATION_SCHEMA",
    "read_actuals",
    "read_forecast_frame",
    "read_table",
    "export_forecast",
    "read_saved_csv",
    "scan_csv",
    "scan_labelled_csv",
    "scan_parquet",
    "sink_csv",
    "sink_parquet",
]
