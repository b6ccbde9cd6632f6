"""Lineage cuts: intermediate tables written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordinal_forest.sources.tables import new_output_path


def write_once(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Later steps start from files that every executor can reach, so a lost
    executor costs only its own tasks and nothing is computed twice.
    """
    path = new_output_path(df.sparkSession, f"llm/{kind}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
