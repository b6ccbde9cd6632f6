"""Exact quantiles of large groups by counting digits, without sorting or collecting a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bits of the lower of the two digits in which a number is looked up.
LOW_BITS = 20


def exact_quantiles(df: DataFrame, keys: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """The smallest value that at least the given percentage of each group's values do not exceed.

    ``value`` is a 64-bit integer column; rows where it is null do not count.
    ``keys`` must not be null. Returns the keys and one column for each name in
    ``percents``.

    Values are first counted by their upper digit. The counts show in which digit
    each wanted rank lies, and only that digit's values are counted one by one. So
    a window sees counts, of which there are few, and never the rows of a group.
    """
    split = df.where(F.col(value).isNotNull()).select(*keys, F.shiftright(value, LOW_BITS).alias("_high"), F.col(value).bitwiseAND((1 << LOW_BITS) - 1).alias("_low"))
    by_high = split.groupBy(*keys, "_high").agg(F.count("*").alias("_n"))
    group, ordered = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("_high")
    counted = by_high.select(*keys, "_high", (F.sum("_n").over(ordered) - F.col("_n")).alias("_before"), "_n", F.sum("_n").over(group).alias("_total"))
    ranks = F.array(*[F.struct(F.lit(name).alias("name"), F.ceil(F.col("_total") * p / 100).alias("rank")) for name, p in percents.items()])
    wanted = counted.withColumn("_want", F.explode(ranks)).where((F.col("_want.rank") > F.col("_before")) & (F.col("_want.rank") <= F.col("_before") + F.col("_n")))
    wanted = wanted.select(*keys, "_high", F.col("_want.name").alias("_name"), (F.col("_want.rank") - F.col("_before")).alias("_rank"))

    by_low = split.join(wanted.select(*keys, "_high").distinct(), [*keys, "_high"], "left_semi").groupBy(*keys, "_high", "_low").agg(F.count("*").alias("_n"))
    reached = by_low.withColumn("_upto", F.sum("_n").over(Window.partitionBy(*keys, "_high").orderBy("_low")))
    found = wanted.join(reached, [*keys, "_high"]).where(F.col("_upto") >= F.col("_rank"))
    whole = F.shiftleft("_high", LOW_BITS) + F.col("_low")
    return found.groupBy(*keys).agg(*[F.min(F.when(F.col("_name") == name, whole)).alias(name) for name in percents])
