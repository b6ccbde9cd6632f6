"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected to a few dimensions and sorted along a Hilbert curve, on
which near points tend to stay near. One curve tears some neighbours apart, so
several are used, each with its own projection and shift. Every curve is cut
into ranges of equal size. A query is compared with the vectors of its own range
and the ranges beside it, and the finds of all curves are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordinal_forest.llm.text import mix
from ordinal_forest.llm.vectors import FINDS, as_matrix, best_of_each, pack_finds, rank_finds, unpack, usable_vectors

AXES = 4
BITS = 8
#: Least vectors in a range, as a multiple of those wanted; smaller tables have fewer ranges, the smallest a single one.
LEAST_FILL = 10


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of points on a grid of ``2**bits`` cells per axis.

    ``cells`` has one row per point. From the coarsest bit down, each quadrant
    of the grid is turned or mirrored so that the curve leaves where the next
    quadrant begins; the bits then interleave in Gray-code order.
    """
    axes = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            inside = (axis >> bit & 1).astype(bool)
            swap = np.where(inside, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(inside, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    key = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ turn) >> bit & 1)
    return key


class Curves:
    """Projections, grid lines and range bounds of every curve, fitted on a sample of vectors."""

    def __init__(self, sample: np.ndarray, ids: np.ndarray, curves: int, ranges: int, seed: int = 3):
        rng = np.random.default_rng(seed)
        axes = min(AXES, sample.shape[1])
        self.projections = [np.linalg.qr(rng.normal(size=(sample.shape[1], sample.shape[1])))[0][:, :axes] for _ in range(curves)]
        self.lines, self.bounds = [], []
        for projection in self.projections:
            shift = rng.random(axes)
            seen = np.sort(sample @ projection, axis=0)
            at = (np.arange(1, 1 << BITS)[:, None] - shift) / (1 << BITS)
            self.lines.append(np.take_along_axis(seen, (at * len(seen)).astype(np.int64), axis=0))
            keys = np.sort(self._keys(sample, ids, len(self.lines) - 1))
            self.bounds.append(keys[np.arange(1, ranges) * len(keys) // ranges])

    def _keys(self, vectors: np.ndarray, ids: np.ndarray, curve: int) -> np.ndarray:
        points = vectors @ self.projections[curve]
        cells = np.stack([np.searchsorted(self.lines[curve][:, i], points[:, i]) for i in range(points.shape[1])], axis=1)
        spread = (mix(ids.astype(np.uint64) + mix(np.array([curve + 1], np.uint64))) >> np.uint64(34)).astype(np.int64)
        return hilbert_keys(cells) << 30 | spread  # equal points spread over ranges too, on each curve in another order

    def ranges(self, vectors: np.ndarray, ids: np.ndarray, curve: int) -> np.ndarray:
        """The range of the curve in which each vector lies."""
        return np.searchsorted(self.bounds[curve], self._keys(vectors, ids, curve), "right")


def search_nearby(table: DataFrame, is_query: Column, k: int = 20, curves: int = 16, window: float = 0.1,
                  range_rows: int = 8_192, sample_rows: int = 40_000) -> DataFrame:
    """The ``k`` largest inner products found for every query among the vectors near it on any curve.

    ``is_query`` picks the queries by ``vec_id``. ``window`` is the share of
    each curve that a query looks at; it sets recall, at any table size. Curves
    are fitted on about ``sample_rows`` vectors, but every vector is indexed.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, in double
    precision on the original vectors; ties go to the smaller ``vec_id``. Zero
    vectors take no part; see :func:`usable_vectors` for null, odd and repeated
    rows. An empty table gives an empty result.
    """
    vectors, length = usable_vectors(table, skip_zero=True)
    vectors = vectors.withColumn("asks", is_query)
    n = vectors.count()
    slots = 1 << 30
    picked = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(slots)) < min(1.0, sample_rows / max(n, 1)) * slots
    sample = vectors.where(picked).select("vec_id", "embedding").toArrow().combine_chunks()
    if not len(sample):
        sample = vectors.select("vec_id", "embedding").limit(1000).toArrow().combine_chunks()
    if not len(sample):
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    ranges = max(min(round(3 / window), n // (LEAST_FILL * k)), -(-n // range_rows))
    reach = max(1, round((window * ranges - 1) / 2))
    fitted = Curves(as_matrix(sample.column("embedding").combine_chunks(), length), sample.column("vec_id").to_numpy(), curves, ranges)
    shared = table.sparkSession.sparkContext.broadcast(fitted)
    groups = -(-n // 50_000) or 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, asks = np.asarray(batch.column("vec_id")), batch.column("asks").to_numpy(zero_copy_only=False)
            matrix = as_matrix(batch.column("embedding"), length)
            for curve in range(curves):
                home = shared.value.ranges(matrix, ids, curve)
                parts = [(home, np.arange(len(ids)), False)]
                rows = np.flatnonzero(asks)
                parts += [(home[rows] + step, rows, True) for step in range(-reach, reach + 1)]
                for place, rows, query in parts:
                    order = np.argsort(place, kind="stable")
                    cells, begin = np.unique(place[order], return_index=True)
                    groups_ = [(c, rows[x]) for c, x in zip(cells, np.split(order, begin[1:])) if 0 <= c < ranges]
                    yield pa.RecordBatch.from_pydict({
                        "cell": pa.array([curve * ranges + int(c) for c, _ in groups_], pa.int64()),
                        "asks": pa.array([query] * len(groups_), pa.bool_()),
                        "ids": pa.array([ids[x].tobytes() for _, x in groups_], pa.binary()),
                        "vectors": pa.array([matrix[x].astype(np.float64).tobytes() for _, x in groups_], pa.binary())})

    def compare(part: pa.Table) -> pa.Table:
        asks = part.column("asks")
        own, near = part.filter(pa.compute.invert(asks)), part.filter(asks)
        ids, queries = unpack(own.column("ids"), np.int64), unpack(near.column("ids"), np.int64)
        matrix, wanted = (unpack(x.column("vectors"), np.float64).reshape(-1, length) for x in (own, near))
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for low in range(0, len(queries) if len(ids) else 0, 512):
            scores = wanted[low:low + 512] @ matrix.T
            scores[queries[low:low + 512, None] == ids] = -np.inf
            top = min(k, len(ids))
            edge = np.partition(scores, len(ids) - top, axis=1)[:, len(ids) - top]
            row, col = np.nonzero((scores >= edge[:, None]) & (scores > -np.inf))
            best = best_of_each(row, scores[row, col], ids[col], k)
            row, col = row[best], col[best]
            out.append((queries[low + row], ids[col], scores[row, col]))
        return pack_finds(*(np.concatenate(x) for x in zip(*out)), groups)

    dealt = vectors.mapInArrow(deal, "cell long, asks boolean, ids binary, vectors binary")
    return rank_finds(dealt.groupBy("cell").applyInArrow(compare, FINDS), k, groups, "double")
