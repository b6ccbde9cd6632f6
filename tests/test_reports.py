"""Laws that hold for every table: row sums, nested training shares, one best setting, error bounds."""

import os

import pytest
from pyspark.sql import functions as F
from ordinal_forest.plans import observations as ob
from ordinal_forest.plans import scoring as sc


@pytest.fixture
def fire_files(spark, tmp_path):
    """Made-up files: one good (with a repeated delivery), one with a bad target."""
    rows = [(1, "good.csv", 1, "1;2;20"), (1, "good.csv", 1, "1;2;20"), (2, "good.csv", 2, "3;;81"), (3, "bad.csv", 1, "1;2;3"), (4, "bad.csv", 2, "1;2;NA")]
    lines = spark.createDataFrame(rows, "line_id long, batch string, line_no int, value string")
    lines.select("line_id", "batch", F.lit("fire").alias("kind"), "line_no", "value", F.current_timestamp().alias("landed_at")).write.parquet(
        f"{tmp_path}/obs_lines.parquet")
    return str(tmp_path)


def test_landed_lines_are_scanned_once_by_a_conversion(spark, small):
    obs = spark.read.parquet(f"{small}/obs_lines.parquet")
    accepted, rejected = ob.judged_batches(ob.parsed_once(spark, obs, "fire"))
    for df in (accepted, rejected):
        assert not any("obs_lines" in f for f in df.inputFiles())


def test_disagreement_of_forests_is_a_share(spark, small):
    rows = sc.model_disagreement(spark, small).collect()
    shares = [v for r in rows for k, v in r.asDict().items() if "share" in k or "rate" in k]
    assert rows and all(0 <= v <= 1 for v in shares if v is not None)
