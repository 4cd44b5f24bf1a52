"""Where jobs keep their written tables and checkpoints.

Tables a job must persist, and checkpoints that cut long lineages, live under the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared by all executors.  Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "panelcast.output.dir"
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if the session lacks one."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        root = sc.getCheckpointDir() or tempfile.mkdtemp(prefix="panelcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a fresh folder below the checkpoint folder and reads it back.

    This cuts the lineage, survives lost executors, keeps later scans to the columns they need
    and gives the planner the table's true size.  The write's shuffle files go as soon as it ends.
    """
    return _write_fresh(df, name)[0]


def _write_fresh(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/stored/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(CLEANUP_CONF)
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP_CONF, before)
    return spark.read.schema(df.schema).parquet(path), path


@contextmanager
def passing_tables() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like :func:`stored` for tables that are needed only inside the ``with`` block.

    They are removed when it ends, so whatever reads them must have been written by then.
    """
    made: list[tuple[SparkSession, str]] = []

    def store(df: DataFrame, name: str) -> DataFrame:
        table, path = _write_fresh(df, name)
        made.append((df.sparkSession, path))
        return table

    try:
        yield store
    finally:
        for spark, path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def output_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A path for a table written by a job: under ``panelcast.output.dir`` if set, else the checkpoint folder.

    Each input folder has its own outputs, so jobs over different inputs never replace each other's.
    """
    base = spark.conf.get(OUTPUT_CONF, None)
    base = base.rstrip("/") if base else checkpoint_root(spark) + "/panelcast"
    source = data_dir.rstrip("/")
    key = f"{source.rpartition('/')[2]}-{hashlib.sha1(source.encode()).hexdigest()[:12]}"
    return "/".join([base, key, *parts])


def table_path(data_dir: str, name: str) -> str:
    """The Parquet file or folder of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
