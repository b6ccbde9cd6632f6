"""Quality scores by similarity-weighted votes of labelled neighbours.

Texts become latent-semantic vectors: hashed terms, weighted by rarity and
projected onto the leading singular vectors of a labelled sample. Every
document is compared with all labelled vectors, and its most similar ones vote
with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordinal_forest.llm.sampling import labelled_texts
from ordinal_forest.llm.text import ALNUM, LOWER_CODES, NOT_SPACE, SpanHasher, text_chunks, whole_text, word_spans

TERM_BITS = 12
DIMENSIONS = 48
#: The last columns tell a text's form: the tenth in which its share of repeated words lies, then of signs, then its doublings of length.
FORM = 32
FORM_WEIGHT = 3.0
#: Bytes of signs: neither letters, digits nor white space.
SIGNS = NOT_SPACE & ~ALNUM


@dataclass
class LabelledNeighbours:
    """The projection of hashed terms, and labelled vectors of length 1 with their votes."""

    rarity: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


def term_matrix(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Damped counts of hashed terms, one row of 4,096 columns per text.

    Terms are lower-cased words and runs of signs. The last columns mark how
    much of the text repeats the word before, how many signs it has for its
    words, and how long it is.
    """
    n, size, hasher = len(offsets) - 1, 1 << TERM_BITS, SpanHasher(data, LOWER_CODES)
    starts, ends, rows = word_spans(data, offsets, ALNUM)
    words = hasher(starts, ends)
    again = (words[1:] == words[:-1]) & (rows[1:] == rows[:-1])
    sign_starts, sign_ends, sign_rows = word_spans(data, offsets, SIGNS)
    terms = np.concatenate([words, hasher(sign_starts, sign_ends)]) % np.uint64(size - FORM)
    place = np.concatenate([rows, sign_rows]) * size + terms.astype(np.int64)
    matrix = np.log1p(np.bincount(place, minlength=n * size).astype(np.float32).reshape(n, size))
    count, repeats, signs = (np.bincount(x, minlength=n) for x in (rows, rows[1:][again], sign_rows))
    for base, level in ((0, np.minimum(repeats * 10 // np.maximum(count, 1), 9)), (10, np.minimum(signs * 10 // np.maximum(count + signs, 1), 9)),
                        (20, np.minimum(np.log2(np.maximum(count, 1)).astype(np.int64), 11))):
        matrix[np.arange(n), size - FORM + base + level] = FORM_WEIGHT * (count + signs > 0)
    return matrix


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, offsets, data in text_chunks(batch.column("text"), 1 << 18):
            matrix = term_matrix(data, offsets)
            rows, terms = np.nonzero(matrix)
            ends = np.searchsorted(rows, np.arange(len(matrix) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").slice(first, len(matrix)), pa.ListArray.from_arrays(ends, terms.astype(np.int16)),
                 pa.ListArray.from_arrays(ends, matrix[rows, terms])], ["label", "terms", "counts"])


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", per_class: int = 2_000, seed: int = 11) -> LabelledNeighbours:
    """Learn the latent space and keep the labelled vectors, at most about ``per_class`` of each label (1: good, 0: not).

    ``labels`` holds one label per ``doc_id``; null labels are left out. Each vector's weight makes up for the
    sampling of its class, so the votes follow the whole table.
    """
    sample, shares = labelled_texts(docs, labels, label, key, per_class)
    table = sample.mapInArrow(_term_rows, "label int, terms array<smallint>, counts array<float>").toArrow()
    labels = np.asarray(table.column("label").to_pylist(), np.int64)
    matrix = np.zeros((len(labels), 1 << TERM_BITS), np.float32)
    at = 0
    for part in table.to_batches():
        terms, counts = part.column("terms"), part.column("counts")
        row = np.repeat(np.arange(len(part)), np.diff(np.asarray(terms.offsets)))
        matrix[at + row, np.asarray(terms.flatten(), np.int64)] = np.asarray(counts.flatten())
        at += len(part)
    rarity = np.log((1 + len(labels)) / (1 + (matrix > 0).sum(axis=0))).astype(np.float32)
    matrix = _unit(matrix * rarity)
    basis = np.random.default_rng(seed).normal(size=(1 << TERM_BITS, DIMENSIONS)).astype(np.float32)
    for _ in range(6):  # subspace iteration towards the leading right singular vectors
        basis = np.linalg.qr(matrix.T @ (matrix @ basis))[0]
    weights = np.array([1 / shares[int(x)] for x in labels], np.float32)
    return LabelledNeighbours(rarity, basis, _unit(matrix @ basis), labels.astype(np.float32), weights)


def vote(model: LabelledNeighbours, vectors: np.ndarray, neighbours: int = 15, sharpness: float = 8.0) -> np.ndarray:
    """Weighted share of good labels among the most similar labelled vectors of each row."""
    if not len(model.vectors):
        return np.full(len(vectors), 0.5)
    near = vectors @ model.vectors.T
    k = min(neighbours, near.shape[1])
    picked = np.argpartition(-near, k - 1, axis=1)[:, :k]
    weight = np.exp(sharpness * (np.take_along_axis(near, picked, axis=1) - 1)) * model.weights[picked]
    return (weight * model.labels[picked]).sum(axis=1) / weight.sum(axis=1)


def score_quality(docs: DataFrame, model: LabelledNeighbours, key: str = "doc_id", keep_rows: bool = False) -> DataFrame:
    """Probability that each whole text is of good quality: one row per input row with ``doc_id`` and ``score``.

    Texts without any term (null, empty, white space) score 0. Repeated rows
    get equal scores; other columns take no part. Without labelled rows every
    other text scores 0.5. ``keep_rows`` adds ``row``, a struct of the input row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for first, offsets, data in text_chunks(batch.column("text"), 1 << 20):
                for low in range(0, len(offsets) - 1, 1024):
                    part = offsets[low:low + 1025]
                    matrix = term_matrix(data[part[0]:part[-1]], part - part[0])
                    value = vote(model, _unit((matrix * model.rarity) @ model.projection))
                    value = np.where(matrix.any(axis=1), value, 0.0)
                    part = batch.slice(first + low, len(matrix))
                    yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(value.astype(np.float64)), *(part.column(c) for c in rest)],
                                                     ["doc_id", "score", *rest])

    rest = ["row"] if keep_rows else []
    whole = [F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")] if keep_rows else []
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), whole_text(), *whole)
    kept = f", row {rows.schema['row'].dataType.simpleString()}" if keep_rows else ""
    return rows.mapInArrow(score, f"doc_id long, score double{kept}")
