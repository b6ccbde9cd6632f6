"""Clustering of integer vectors with a progressive search in Walsh-Hadamard space.

The transform adds and subtracts components only, so it is exact on integers,
and it keeps distances up to a constant factor. The difference to every centroid
is summed from the coarsest coefficients to the finest. As soon as one centroid
is certainly farther away than another, its sum is left unfinished. The sums that
remain are finished, so the nearest centroid and its distance are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordinal_forest.llm.scratch import write_once

#: Coefficients added between two looks at which centroids are still possible.
STEP = 8
#: Vectors searched at once.
BLOCK_ROWS = 4_096
#: Below this size of a component all sums fit 64 bits; larger ones are added as Python integers.
MOST_FAST = 1 << 22
_LONG = (1 << 63) - 1


def transform(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, in order of rising number of sign changes."""
    rows, n = x.shape
    signs, reach = np.ones((1, 1), np.int8), 1
    while reach < n:
        pair = x.reshape(rows, n // (2 * reach), 2, reach)
        x = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], axis=2).reshape(rows, n)
        signs, reach = np.block([[signs, signs], [signs, -signs]]), reach * 2
    return x[:, np.argsort((np.diff(signs, axis=1) != 0).sum(axis=1), kind="stable")]


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each row; ties go to the smaller number."""
    n = x.shape[1]
    if max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0)) >= MOST_FAST:
        x, centroids = x.astype(object), centroids.astype(object)
    rows, c = transform(x), transform(centroids)
    gap = np.zeros((len(x), len(c)), rows.dtype)
    left, left_c = (rows * rows).sum(axis=1), (c * c).sum(axis=1)
    possible = np.ones(gap.shape, bool)
    for begin in range(0, n, STEP):
        part, part_c = rows[:, begin:begin + STEP], c[:, begin:begin + STEP]
        for k in range(len(c)):
            at = np.flatnonzero(possible[:, k])
            difference = part[at] - part_c[k]
            gap[at, k] += (difference * difference).sum(axis=1)
        left, left_c = left - (part * part).sum(axis=1), left_c - (part_c * part_c).sum(axis=1)
        most = gap + 2 * (left[:, None] + left_c)  # (a - b)^2 <= 2 (a^2 + b^2) bounds what is still to come
        possible &= gap <= np.where(possible, most, most.max(initial=0)).min(axis=1)[:, None]
    final = np.where(possible, gap, gap.max(initial=0) + 1)
    best = np.argmin(final, axis=1) if len(final) else np.zeros(0, np.int64)
    return best, final[np.arange(len(x)), best] // n


def _integer_blocks(table: DataFrame, key: str, vector: str, length: int, scale: int) -> DataFrame:
    x = F.col("x")
    fits = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float(2**62 // scale)))
    rows = table.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("x"))
    rows = rows.where(x.isNotNull() & (F.size(x) == length) & F.coalesce(fits, F.lit(False)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), BLOCK_ROWS):
                batch = whole.slice(first, BLOCK_ROWS)
                numbers = np.floor(np.asarray(batch.column("x").flatten()) * scale).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([batch.column("vec_id").to_pylist()], pa.list_(pa.int64())), pa.array([numbers.tobytes()], pa.binary())], ["ids", "numbers"])

    return write_once(rows.mapInArrow(pack, "ids array<long>, numbers binary"), "vectors")


def _column_sums(values: np.ndarray) -> tuple[list[int], list[int]]:
    """Sums of each column in two parts, of the numbers' upper and lower 32 bits, so that neither overflows."""
    return [(values >> 32).sum(axis=0).tolist(), (values & 0xFFFFFFFF).sum(axis=0).tolist()]


def _totals(blocks: DataFrame, centroids: np.ndarray, length: int) -> dict[int, tuple[int, list[int]]]:
    """For each centroid with members: their number, and the exact sums of their components and distances."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for numbers in batch.column("numbers").to_pylist():
                x = np.frombuffer(numbers, np.int64).reshape(-1, length)
                best, distance = nearest(x, centroids)
                columns = np.column_stack([x, np.minimum(distance, _LONG).astype(np.int64)])
                found += [(int(k), int((best == k).sum()), *_column_sums(columns[best == k])) for k in np.unique(best)]
            yield pa.RecordBatch.from_pylist([dict(zip(("cluster", "n", "high", "low"), f)) for f in found], pa.schema(
                [("cluster", pa.int32()), ("n", pa.int64()), ("high", pa.list_(pa.int64())), ("low", pa.list_(pa.int64()))]))

    sums = blocks.mapInArrow(add_up, "cluster int, n long, high array<long>, low array<long>")
    spread = sums.select("cluster", "n", F.posexplode(F.arrays_zip("high", "low")).alias("place", "sum"))
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(a) for c, a in (("sum.high", "high"), ("sum.low", "low"))]
    out: dict[int, tuple[int, list[int]]] = {}
    for r in spread.groupBy("cluster", "place").agg(F.sum("n").alias("n"), *exact).orderBy("place").collect():
        out.setdefault(r["cluster"], (r["n"], []))[1].append((int(r["high"]) << 32) + int(r["low"]))
    return out


def cluster_vectors(table: DataFrame, k: int = 8, updates: int = 10, length: int = 64, scale: int = 1024, seed: str = "3",
                    key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Assign vectors to ``k`` centroids after ``updates`` exact rounds of moving each centroid to its members' mean.

    A component x counts as the integer floor(``scale`` * x). Only vectors of
    ``length`` components (a power of two) take part, none of them null, infinite,
    or too large for a 64-bit integer once scaled. Centroids start as the vectors
    whose ``{seed}:{key}`` has the smallest SHA-256; if there are fewer than ``k``
    vectors, there are as many centroids. Means are rounded down, and a centroid
    without members stays. Each row counts as a vector of its own, also if its
    id is repeated or null.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (sums of distances), and ``centroid_sha256``. Distances and
    sums beyond the largest 64-bit integer are given as that. The driver holds
    only the centroids and their sums.
    """
    blocks = _integer_blocks(table, key, vector, length, scale)
    begin = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    starts = blocks.select(F.posexplode("ids").alias("at", "id"), "numbers").select(
        begin.alias("order"), F.expr(f"substring(numbers, at * {8 * length} + 1, {8 * length})").alias("numbers"))
    chosen = [np.frombuffer(r["numbers"], np.int64) for r in starts.orderBy(F.asc_nulls_last("order"), "numbers").limit(k).collect()]
    centroids = np.array(chosen, np.int64).reshape(-1, length)
    if not len(centroids):
        return table.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    for _ in range(updates):
        centroids = centroids.copy()
        for cluster, (n, sums) in _totals(blocks, centroids, length).items():
            centroids[cluster] = [s // n for s in sums[:length]]
    spent = {cluster: sums[length] for cluster, (_, sums) in _totals(blocks, centroids, length).items()}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, numbers in zip(batch.column("ids"), batch.column("numbers").to_pylist()):
                best, distance = nearest(np.frombuffer(numbers, np.int64).reshape(-1, length), centroids)
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(best.astype(np.int32)), pa.array(np.minimum(distance, _LONG).astype(np.int64))], ["vec_id", "cluster", "distance"])

    def of_cluster(values: list, kind: str):
        return F.array(*[F.lit(v).cast(kind) for v in values])[F.col("cluster")]

    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return blocks.mapInArrow(assign, "vec_id long, cluster int, distance long").select(
        "vec_id", "cluster", "distance", of_cluster([min(spent.get(i, 0), _LONG) for i in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(min(sum(spent.values()), _LONG)).cast("long").alias("inertia"), of_cluster(hashes, "string").alias("centroid_sha256"))
