"""Exact top-k search over integer vectors with an impact-ordered index.

Each block of vectors is indexed by dimension, its postings sorted by value. A
query takes the posting segments of all dimensions in descending order of their
contribution to the score. It stops once the contributions still to come
provably cannot lift another vector into the top k, and scores the vectors that
remain possible exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordinal_forest.llm.vectors import FINDS, as_matrix, pack_finds, rank_finds, usable_vectors

BLOCK_ROWS = 16_384
QUERY_ROWS = 4_096
#: Segment bounds, as shares of the largest single contribution of the query.
IMPACT_LEVELS = (0.2, 0.05, 0.0)


@dataclass
class ImpactIndex:
    """Postings of a block: per dimension the vectors' rows in ascending order of value, and those values."""

    vectors: np.ndarray
    rows: np.ndarray
    values: np.ndarray


def build_index(vectors: np.ndarray) -> ImpactIndex:
    """Sort the postings of each dimension by impact."""
    columns = np.ascontiguousarray(vectors.T)
    rows = np.argsort(columns, axis=1, kind="stable")
    return ImpactIndex(vectors, rows, np.take_along_axis(columns, rows, axis=1))


def search_index(index: ImpactIndex, query: np.ndarray, k: int, leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
    """Rows that may be among the ``k`` best of the block, with exact scores.

    The result holds every row whose score reaches the k-th best, ties
    included. ``leave_out`` is the query's own row, if it lies in this block.
    """
    n, dims = index.vectors.shape
    partial, taken = np.zeros(n, np.int64), np.zeros(n, np.int64)  # the score so far, and how many dimensions it covers
    left, right = np.zeros(dims, np.int64), np.full(dims, n)
    ends = np.where(query > 0, index.values[:, -1], index.values[:, 0]) * query
    possible, least = np.arange(n), np.iinfo(np.int64).min // 4
    for level in IMPACT_LEVELS:
        bound = int(ends.max() * level) if ends.max() > 0 else 0
        for d in np.flatnonzero(query):
            weight = int(query[d])
            if weight > 0:  # the highest values contribute most
                stop = int(np.searchsorted(index.values[d], -(-bound // weight), "left"))
                span = slice(stop, right[d])
                right[d] = min(right[d], stop)
            else:  # the lowest values do
                stop = int(np.searchsorted(index.values[d], -(bound // -weight) - (bound % -weight > 0), "right"))
                span = slice(left[d], stop)
                left[d] = max(left[d], stop)
            at = index.rows[d, span]
            partial[at] += index.values[d, span] * weight
            taken[at] += 1
        if leave_out >= 0:
            partial[leave_out] = np.iinfo(np.int64).min // 2
        guess = np.argpartition(partial, max(n - 4 * k, 0))[-4 * k:]
        guess = guess[guess != leave_out]
        if len(guess) >= k:
            least = max(least, int(np.sort(index.vectors[guess] @ query)[-k]))
        possible = np.flatnonzero(partial + (dims - taken) * bound >= least)
        if len(possible) <= max(8 * k, n // 64):
            break
    possible = possible[possible != leave_out]
    return possible, index.vectors[possible] @ query


def search_exactly(table: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` highest inner products of every query with all other vectors.

    Components x become ``floor(scale * x)``. ``is_query`` picks the queries by
    ``vec_id``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller ``vec_id``, and a query with fewer than
    ``k`` other vectors gets them all. See :func:`usable_vectors` for null,
    odd and repeated rows. An empty table gives an empty result.

    Blocks of queries meet blocks of vectors, both of bounded size, so no task
    or broadcast grows with the table.
    """
    vectors, length = usable_vectors(table)
    whole = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale).cast("long")).alias("embedding"), is_query.alias("asks"))
    sizes = whole.agg(F.count("*").alias("n"), F.count(F.when(F.col("asks"), 1)).alias("q")).first()
    blocks, turns = -(-sizes["n"] // BLOCK_ROWS) or 1, -(-sizes["q"] // QUERY_ROWS) or 1
    place = F.xxhash64("vec_id")
    members = whole.select("vec_id", "embedding", F.lit(False).alias("asks"), F.pmod(place, F.lit(blocks)).alias("block"),
                           F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"))
    askers = whole.where("asks").select("vec_id", "embedding", "asks", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
                                        F.pmod(place, F.lit(turns)).cast("int").alias("turn"))

    def search(part: pa.Table) -> pa.Table:
        part = part.combine_chunks()
        ids, asks = part.column("vec_id").to_numpy(), part.column("asks").to_numpy()
        matrix = as_matrix(part.column("embedding").combine_chunks(), length)
        own, queries = ids[~asks], ids[asks]
        out = [(np.zeros(0, np.int64),) * 3]
        if len(own):
            index, home = build_index(matrix[~asks]), {int(v): i for i, v in enumerate(own)}
            for query, vector in zip(queries, matrix[asks]):
                rows, scores = search_index(index, vector, k, home.get(int(query), -1))
                best = np.lexsort((own[rows], -scores))[:k]
                out.append((np.full(len(best), query), own[rows[best]], scores[best]))
        return pack_finds(*(np.concatenate(x) for x in zip(*out)), turns)

    finds = members.unionByName(askers).repartition(blocks * turns, "block", "turn").groupBy("block", "turn").applyInArrow(search, FINDS)
    return rank_finds(finds, k, turns, "long")
