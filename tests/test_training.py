"""Training, splitting and model round trips: invariants of learned models."""

import pytest
from pyspark.sql import functions as F

from ordinal_forest.operators.split import fold_of, in_test_side
from ordinal_forest.plans import libsvm as lv


def test_holdout_is_stable_and_about_one_in_five(spark, data_root):
    base = f"{data_root}/sf0.1"
    a = lv.holdout_split(spark, base)
    lines = spark.read.parquet(f"{base}/libsvm_lines.parquet").repartition(7).orderBy(F.rand(3))
    b = lv.parse_libsvm(lines).filter("status = 'ok'").select(
        "line_id", F.when(in_test_side("line_id", 42), "test").otherwise("train").alias("side"))
    joined = a.join(b.withColumnRenamed("side", "side_b"), "line_id")
    assert joined.count() == a.count() == a.select("line_id").distinct().count()
    assert joined.filter("side <> side_b").count() == 0
    shares = a.groupBy("dataset").agg(F.count("*").alias("n"), F.avg((F.col("side") == "test").cast("int")).alias("s"))
    for r in shares.collect():
        if r["n"] >= 10000:
            assert 0.185 <= r["s"] <= 0.215


def test_folds_cover_every_line_once(spark):
    df = spark.range(20000).select(fold_of("id", 42, 5).alias("f"))
    counts = {r["f"]: r["count"] for r in df.groupBy("f").count().collect()}
    assert sorted(counts) == [0, 1, 2, 3, 4] and sum(counts.values()) == 20000
    assert min(counts.values()) > 3700
