"""Asking the whole corpus about keys, without moving every occurrence of a key.

Documents are dealt into groups of bounded size. Each group reduces its keys
(words, windows, ...) to distinct ones, packs them by hash into buckets and
sends each bucket one packet. A bucket sees a key at most once per group, however
common it is, so no key overloads a task. It answers every packet in the order
of its keys, and each group reads the answers beside its own documents again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordinal_forest.llm.text import whole_text

GROUP_BYTES = 8 << 20
ANSWERS = "home long, bucket long, round int, answer binary"


def deal_documents(docs: DataFrame, key: str = "doc_id", group_bytes: int = GROUP_BYTES) -> tuple[DataFrame, int]:
    """Deal documents into groups of about ``group_bytes`` of text.

    Returns ``home`` (the group), ``doc_id``, ``text`` (null read as empty) and
    ``row``, a struct of the document's columns but the text, and the number of
    groups.
    """
    size = docs.agg(F.sum(F.octet_length(whole_text()))).first()[0] or 0
    groups = -(-size // group_bytes) or 1
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(F.pmod(F.xxhash64(key, "text"), F.lit(groups)).alias("home"), F.col(key).cast("long").alias("doc_id"),
                       whole_text(), F.struct(*rest).alias("row")), groups


def bucket_order(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Order that puts keys bucket by bucket, and where each bucket begins."""
    bucket = (keys % np.asarray(buckets, keys.dtype)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def packets(home: int, order: np.ndarray, edges: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """One row per bucket that gets keys: ``home``, ``bucket`` and the packed ``columns``."""
    full = np.flatnonzero(np.diff(edges))
    return pa.table({"home": pa.array([home] * len(full), pa.int64()), "bucket": pa.array(full, pa.int64()), **{
        name: pa.array([values[order[edges[b]:edges[b + 1]]].tobytes() for b in full], pa.binary()) for name, values in columns.items()}})


def answer_packets(part: pa.Table, sizes: np.ndarray, answers: np.ndarray, turn: int) -> pa.Table:
    """Send ``answers``, in the order of the packets' keys, back to the packets' homes."""
    edges = np.concatenate([[0], np.cumsum(sizes)])
    return pa.table({"home": part.column("home"), "bucket": part.column("bucket"), "round": pa.array([turn] * len(sizes), pa.int32()),
                     "answer": pa.array([answers[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())})


def read_answers(part: pa.Table, turn: int, order: np.ndarray, dtype: type) -> np.ndarray:
    """Answers of one round in the order in which the home's keys stood before packing."""
    mine = part.filter(pa.compute.equal(part.column("round"), turn)).sort_by("bucket")
    joined = np.frombuffer(b"".join(mine.column("answer").to_pylist()), dtype)
    out = np.empty(len(order), dtype)
    out[order] = joined
    return out


def beside(homes: DataFrame, answers: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``work`` on each group of documents together with the answers it got."""
    return homes.groupBy("home").cogroup(answers.groupBy("home")).applyInArrow(work, schema)
