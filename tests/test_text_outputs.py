"""Text outputs, one folder per file, on lines made up for the tests."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ordinal_forest.plans import observations

NAMES = ["a/x.csv", "b/x.csv", "50% = {half}.csv", "it's [one]^:*?#\"\\.csv", "weiß & grün.csv", "", None]


def folders(path):
    return {p.name for p in Path(path).iterdir() if p.is_dir()}


def test_parts_of_a_file_are_in_line_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(observations, "PART_LINES", 10)
    lines = spark.range(95).select(F.lit("a.csv").alias("batch"), F.col("id").cast("int").alias("line_no"), F.col("id").cast("string").alias("line"))
    run = Path(observations.write_libsvm_per_batch(lines.repartition(4), str(tmp_path / "out")))
    parts = sorted(run.glob("batch=a.csv/*.txt"))
    assert len(parts) == 10
    assert "".join(p.read_text() for p in parts).split() == [str(i) for i in range(95)]
