"""Reproducible holdout assignment.

``DataFrame.randomSplit`` draws from per-partition generators, so a change of
partitioning or row order moves rows between sides. Hashing a stable row key
with the seed gives every row its own uniform draw instead: the same seed
gives the same sides on any cluster, and sides are disjoint and complete.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(1 << 53)


def uniform_draw(key: str | Column, seed: int, salt: int = 0) -> Column:
    """A uniform number in [0, 1) from the row key and seed."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(int(seed)), F.lit(int(salt)), k)
    return F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(_SCALE)


def in_test_side(key: str | Column, seed: int, weights=(1.0, 0.25)) -> Column:
    """True for rows drawn to the test side; weights are normalised, as randomSplit does."""
    train_share = weights[0] / float(sum(weights))
    return uniform_draw(key, seed) >= F.lit(train_share)


def fold_of(key: str | Column, seed: int, k: int) -> Column:
    """A fold number in [0, k) from the row key and seed."""
    return F.floor(uniform_draw(key, seed, salt=1) * F.lit(k)).cast("int")


def split_holdout(df, seed: int = 42, key: str = "line_id", weights=(1.0, 0.25)):
    """(train, test): disjoint and complete, each row's side fixed by its key and the seed."""
    side = in_test_side(key, seed, weights)
    return df.filter(~side), df.filter(side)
