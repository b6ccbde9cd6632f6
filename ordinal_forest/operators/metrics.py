"""Holdout metrics: exact error and the within-one-class error that forgives
adjacent classes. Counts are computed in one aggregation pass."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_wrong(label: str = "label", prediction: str = "prediction") -> Column:
    return F.col(prediction) != F.col(label)


def is_far(label: str = "label", prediction: str = "prediction") -> Column:
    """The prediction is none of label-1, label and label+1."""
    p, l = F.col(prediction), F.col(label)
    return (p != l - 1) & (p != l) & (p != l + 1)


def error_aggs(label: str = "label", prediction: str = "prediction", n_name: str = "n_test") -> list[Column]:
    """n, n_wrong, n_far, total_error and approx_error (null when n is 0)."""
    n = F.count(F.lit(1))
    wrong = F.count_if(is_wrong(label, prediction))
    far = F.count_if(is_far(label, prediction))
    return [
        n.alias(n_name),
        wrong.alias("n_wrong"),
        far.alias("n_far"),
        F.try_divide(wrong.cast("double"), n.cast("double")).alias("total_error"),
        F.try_divide(far.cast("double"), n.cast("double")).alias("approx_error"),
    ]
