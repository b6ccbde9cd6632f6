"""Helpers shared by the jobs: writing a result once and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordinal_forest.sources.tables import new_output_path


def materialize(spark: SparkSession, df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return it read back.

    Jobs that both return a result and write side outputs compute the result
    once this way; the written table also cuts the lineage, so a lost executor
    never forces the upstream stages to run again.
    """
    path = new_output_path(spark, kind)
    df.write.parquet(path)
    return spark.read.parquet(path)


def share_within(count_col: str, *keys: str) -> F.Column:
    """``count_col`` over its sum within ``keys``, for aggregated (small) tables."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*keys))
