"""Reading the landed tables and choosing where jobs write.

Tables are Parquet files named after the table inside a base folder. Jobs
that must leave files behind (converted LibSVM text, quarantines, saved
forests, answer logs) write under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor can reach them and a lost
executor's work can be redone.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The folder jobs write outputs under.

    This is the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
    A local master may do without and use the SQL warehouse folder; on a
    cluster, whose executors could not all reach that, its absence is an error.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path and spark.sparkContext.master.startswith("local"):
        path = spark.conf.get("spark.sql.warehouse.dir", None)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return path.rstrip("/")


def new_output_path(spark: SparkSession, kind: str) -> str:
    """A fresh, not yet existing path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/ordinal_forest/{kind}/{uuid.uuid4().hex}"


def new_run_folder(path: str) -> str:
    """A fresh ``run=<time>-<id>`` folder under ``path``.

    Jobs that replace earlier output write each run into its own folder; the
    newest run is the current output and nothing earlier is deleted.
    """
    return f"{path.rstrip('/')}/run={time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
