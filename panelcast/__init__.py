"""panelcast: prepare, forecast and backtest large panels of keyed monthly time series on Spark.

Every public function maps DataFrames to DataFrames.  The package is laid out as

* ``sources``   -- table schemas, readers and writers (Parquet, CSV, forecast export)
* ``functions`` -- column expressions: date parsing, label decoding, metrics terms
* ``operators`` -- reusable panel operators: reshaping, joins, windows, folds, forecasters
* ``plans``     -- end-to-end jobs over a folder of input tables, one function per job
* ``streaming`` -- the incremental merge of newly revealed actuals
"""

from panelcast.spec import PanelSpec, DEFAULT_SPEC

__all__ = ["PanelSpec", "DEFAULT_SPEC"]
