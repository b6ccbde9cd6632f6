"""Saved-forest formats and the LibSVM reader."""

import os
import tempfile

from ordinal_forest.operators.split import split_holdout


def test_split_is_disjoint_and_complete(spark):
    df = spark.range(5000).withColumnRenamed("id", "line_id")
    train, test = split_holdout(df, seed=7)
    a = {r[0] for r in train.collect()}
    b = {r[0] for r in test.collect()}
    assert not (a & b) and len(a | b) == 5000
