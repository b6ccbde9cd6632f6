"""Clean vectors, and blocks of them packed for exchange between tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", skip_zero: bool = False) -> tuple[DataFrame, int]:
    """One ``(vec_id, embedding)`` row per id with a finite vector of the table's commonest length, and that length.

    Rows without an id, and vectors that are null or hold null or non-finite
    components, take no part; with ``skip_zero`` nor do all-zero ones. Of
    several vectors under one id the smallest in array order counts.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = table.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("embedding"))
    rows = rows.where(F.col("vec_id").isNotNull() & x.isNotNull() & (F.size(x) > 0) & F.coalesce(finite, F.lit(False)))
    if skip_zero:
        rows = rows.where(F.exists(x, lambda v: v != 0))
    sizes = rows.groupBy(F.size(x).alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    length = sizes[0]["n"] if sizes else 1
    return rows.where(F.size(x) == length).groupBy("vec_id").agg(F.min("embedding").alias("embedding")), length


def as_matrix(column: pa.Array, length: int) -> np.ndarray:
    """An Arrow list column of equal lengths as a 2-d array."""
    return np.asarray(column.flatten()).reshape(-1, length)


def unpack(column: pa.Array, dtype: type) -> np.ndarray:
    """Join the arrays packed in a binary column."""
    return np.concatenate([np.zeros(0, dtype), *(np.frombuffer(x, dtype) for x in column.to_pylist())])


def best_of_each(query: np.ndarray, score: np.ndarray, found: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best distinct finds of each query: highest score first, ties to the smaller id."""
    order = np.lexsort((found, -score, query))
    q, f = query[order], found[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (q[1:] != q[:-1]) | (f[1:] != f[:-1])
    order, q = order[fresh], q[fresh]
    begin = np.concatenate([[0], np.flatnonzero(q[1:] != q[:-1]) + 1]) if len(q) else np.zeros(0, np.int64)
    rank = np.arange(len(q)) - np.repeat(begin, np.diff(np.append(begin, len(q))))
    return order[rank < k]


def rank_finds(finds: DataFrame, k: int, groups: int, score: str) -> DataFrame:
    """Merge packed finds (``bucket``, ``query``, ``vec``, ``score``) into ranked rows, ``k`` per query.

    ``score`` is the type of the scores, ``long`` or ``double``. Queries are
    dealt over ``groups`` buckets, so each task merges a bounded number.
    """
    kind = np.int64 if score == "long" else np.float64

    def merge(table: pa.Table) -> pa.Table:
        query, vec, value = (unpack(table.column(name), t) for name, t in (("query", np.int64), ("vec", np.int64), ("score", kind)))
        best = best_of_each(query, value, vec, k)
        query, vec, value = query[best], vec[best], value[best]
        rank = np.arange(len(query)) - np.searchsorted(query, query) + 1
        return pa.table({"query_id": query, "rank": rank.astype(np.int32), "vec_id": vec, "score": value})

    return finds.repartition(groups, "bucket").groupBy("bucket").applyInArrow(merge, f"query_id long, rank int, vec_id long, score {score}")


def pack_finds(query: np.ndarray, vec: np.ndarray, score: np.ndarray, groups: int) -> pa.Table:
    """Finds packed by the bucket of their query, for :func:`rank_finds`."""
    home = np.abs(query // 7) % groups
    order = np.argsort(home, kind="stable")
    edges = np.searchsorted(home[order], np.arange(groups + 1))
    parts = [(g, order[a:b]) for g, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
    return pa.table({"bucket": pa.array([g for g, _ in parts], pa.int64()),
                     **{name: pa.array([x[rows].tobytes() for _, rows in parts], pa.binary())
                        for name, x in (("query", query), ("vec", vec), ("score", score))}})


FINDS = "bucket long, query binary, vec binary, score binary"
