"""Packing documents into training batches by optimal length buckets.

Documents of similar length are batched together so that little padding is
needed. The bucket boundaries come from the length histogram of the whole
table: dynamic programming finds the boundaries with the least padding.
Each bucket then forms batches whose padded size stays within a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordinal_forest.llm.text import whole_text

EXACT_BITS = 9
ROWS_PER_RUN = 20_000


def count_words(column: Column) -> Column:
    """Words cut at white space, plus the end marker every document is trained with."""
    return F.regexp_count(column, F.lit(r"[^\x20\x09-\x0D]+")) + 1


def _length_class(length: Column) -> Column:
    """Lengths up to 512 are their own class; beyond, each doubling has 256 classes, so their number is bounded."""
    doublings = F.greatest(F.lit(0), F.floor(F.log2(length.cast("double"))).cast("int") + 1 - EXACT_BITS)
    step = F.pow(F.lit(2.0), doublings)
    return (F.ceil(length / step) * step).cast("long")


def choose_boundaries(longest: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper length of each bucket, minimising the padding over all documents.

    ``longest`` holds the ascending lengths that may bound a bucket and
    ``counts`` the documents of each. The padded size of a bucket is its
    boundary times its documents; the text itself is fixed, so the least padded
    size means the least padding. Ties choose the shorter boundary.
    """
    n = len(longest)
    below = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    best, cuts = np.full(n + 1, np.inf), []
    best[0] = 0.0
    for _ in range(min(buckets, n)):
        cost, cut = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        cost[0] = 0.0
        for j in range(1, n + 1):
            whole = best[:j] + longest[j - 1] * (below[j] - below[:j])
            cut[j] = int(np.argmin(whole))
            cost[j] = whole[cut[j]]
        best = cost
        cuts.append(cut)
    bounds, j = [], n
    for cut in reversed(cuts):
        if j == 0:
            break
        bounds.append(int(longest[j - 1]))
        j = int(cut[j])
    return sorted(bounds)


def pack_documents(docs: DataFrame, buckets: int = 16, token_budget: int = 65_536,
                   length: Column | None = None, key: str = "doc_id") -> DataFrame:
    """Assign every document to a length bucket and a batch within the token budget.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``bucket`` (from 0,
    shortest first), ``padded_length``, ``batch`` (unique within its bucket) and
    ``slot`` (position in the batch, from 0). ``length`` overrides the word
    count. A batch holds at most ``token_budget // padded_length`` documents; a
    document longer than the budget is a batch of its own. Null and empty texts
    have length 1. Repeated rows each take a slot. An empty table gives an empty
    result. Other columns of ``docs`` take no part.

    Batches are numbered inside runs of about 20,000 rows drawn by hash, so no
    task sorts a whole bucket; each run may leave one batch partly filled.
    """
    length = count_words(whole_text()) if length is None else length
    rows = docs.select(F.col(key).alias("doc_id"), length.cast("long").alias("n_tokens"),
                       F.xxhash64(F.col(key), F.col("text")).alias("mark"))
    rows = rows.withColumn("class", _length_class(F.col("n_tokens")))
    seen = rows.groupBy("class").agg(F.count("*").alias("n"), F.max("n_tokens").alias("longest")).orderBy("class").collect()
    if not seen:
        seen = [{"n": 0, "longest": 1}]
    bounds = choose_boundaries(np.array([r["longest"] for r in seen]), np.array([r["n"] for r in seen]), buckets)
    held = [sum(r["n"] for r in seen if low < r["longest"] <= high) for low, high in zip([0, *bounds], bounds)]
    bound_list = F.array(*[F.lit(b) for b in bounds])
    bucket = F.size(F.filter(bound_list, lambda b: b < F.col("n_tokens")))
    runs = F.array(*[F.lit(-(-n // ROWS_PER_RUN) or 1) for n in held])
    placed = (rows.withColumn("bucket", bucket)
              .withColumn("padded_length", F.element_at(bound_list, F.col("bucket") + 1).cast("long"))
              .withColumn("run", F.pmod(F.xxhash64("mark", F.monotonically_increasing_id()), F.element_at(runs, F.col("bucket") + 1))))
    numbered = placed.withColumn("place", F.row_number().over(
        Window.partitionBy("bucket", "run").orderBy("n_tokens", "doc_id", "mark")) - 1)
    fits = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.col("padded_length")))
    return numbered.select(
        "doc_id", "n_tokens", "bucket", "padded_length",
        F.concat_ws("-", "run", F.floor(F.col("place") / fits)).alias("batch"),
        (F.col("place") % fits).cast("int").alias("slot"))
