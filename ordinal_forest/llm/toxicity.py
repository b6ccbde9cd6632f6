"""Toxicity scores from a factorization machine over hashed words.

Beside a weight per word the machine learns a short vector per word; the
product of two vectors is the weight of the pair. So it can tell an insult that
meets a mention of a group from either word alone, which a linear model cannot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordinal_forest.llm.sampling import labelled_texts
from ordinal_forest.llm.text import ALNUM, LOWER_CODES, SpanHasher, row_sums, text_chunks, whole_text, word_spans

TERM_BITS = 20
FACTORS = 8
#: How far from chance, in standard deviations, a word or a pair of words must be for the machine to look at it.
TELLING_WORD, TELLING_PAIR = 4.0, 6.0
#: Words of pairs occur in at least this share of the sampled texts of a class.
PAIR_SHARE = 0.01


@dataclass
class FactorizationMachine:
    """``slot`` maps a hashed word to its row in ``weight`` and ``factors``, or to -1."""

    slot: np.ndarray
    bias: float
    weight: np.ndarray
    factors: np.ndarray

    def logits(self, slots: np.ndarray, rows: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each row, and its sum of factors, from the distinct terms that it holds."""
        own = self.factors[slots]
        total = row_sums(own, rows, n_rows)
        pairs = (total ** 2).sum(axis=1) - np.bincount(rows, (own ** 2).sum(axis=1), n_rows)
        return self.bias + np.bincount(rows, self.weight[slots], n_rows) + pairs / 2, total


def distinct_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed lower-cased words of each row, each once, and their rows."""
    starts, ends, rows = word_spans(data, offsets, ALNUM)
    terms = SpanHasher(data, LOWER_CODES)(starts, ends) >> np.uint64(64 - TERM_BITS)
    both = np.unique(terms | rows.astype(np.uint64) << np.uint64(TERM_BITS))
    return (both & np.uint64((1 << TERM_BITS) - 1)).astype(np.int64), (both >> np.uint64(TERM_BITS)).astype(np.int64)


def _term_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, offsets, data in text_chunks(batch.column("text")):
            terms, rows = distinct_terms(data, offsets)
            n = len(offsets) - 1
            ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, terms.astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(first, n), lists], ["label", "terms"])


def deviation(held: np.ndarray, toxic: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """How far ``toxic`` of ``held`` texts are from the ``expected`` number, about in standard deviations."""
    clean = held - toxic
    likelihood = toxic * np.log(np.maximum(toxic, 1) / np.maximum(expected, 1e-9)) + clean * np.log(np.maximum(clean, 1) / np.maximum(held - expected, 1e-9))
    return np.sqrt(2 * np.maximum(likelihood, 0))


def pair_terms(terms: np.ndarray, rows: np.ndarray, labels: np.ndarray, block: int = 1024) -> np.ndarray:
    """Terms that tell the classes apart in company of another term, whatever they do alone.

    A pair counts if its texts are toxic far more or less often than its two
    terms' own log odds add up to. All pairs of sufficiently common terms are
    counted, a block of terms at a time; their number is bounded by the length
    of the texts, not by how many there are.
    """
    n, positive = len(labels), labels.sum()
    held, toxic = np.bincount(terms, minlength=1 << TERM_BITS), np.bincount(terms, labels[rows], 1 << TERM_BITS)
    common = np.flatnonzero((held >= 10) & ((toxic >= PAIR_SHARE * positive) & (toxic > 0) | (held - toxic >= PAIR_SHARE * (n - positive))))
    column = np.full(1 << TERM_BITS, -1, np.int32)
    column[common] = np.arange(len(common))
    columns, own_rows = column[terms], rows[column[terms] >= 0]
    columns = columns[columns >= 0]
    order = np.argsort(own_rows, kind="stable")
    columns, own_rows = columns[order], own_rows[order]
    odds = np.log((toxic[common] + 0.5) / (held[common] - toxic[common] + 0.5))
    base = np.log((positive + 0.5) / (n - positive + 0.5))
    found = np.zeros(len(common), bool)
    for begin in range(0, len(common), block):
        # each pair once: a block meets itself and the terms after it
        both = np.zeros((2, min(block, len(common) - begin), len(common) - begin), np.float32)
        for first in range(0, n, 2_000):
            lo, hi = np.searchsorted(own_rows, [first, first + 2_000])
            here = np.zeros((min(2_000, n - first), len(common) - begin), np.float32)
            later = columns[lo:hi] >= begin
            here[own_rows[lo:hi][later] - first, columns[lo:hi][later] - begin] = 1
            mine = here[:, :block].T
            both[0] += mine @ here
            both[1] += (mine * labels[first:first + 2_000].astype(np.float32)) @ here
        one, other = np.nonzero(np.triu(both[0] >= 10, 1))
        together, bad = both[0, one, other], both[1, one, other]
        one, other = one + begin, other + begin
        far = deviation(together, bad, together / (1 + np.exp(base - odds[one] - odds[other]))) > TELLING_PAIR
        found[one[far]] = found[other[far]] = True
    return common[found]


def train_machine(terms: np.ndarray, rows: np.ndarray, labels: np.ndarray, steps: int = 400, batch: int = 2_000,
                  rate: float = 0.05, decay: float = 1e-4, seed: int = 7) -> FactorizationMachine:
    """Fit the machine with Adam steps on logistic loss over small batches of rows.

    It looks at the terms that tell the classes apart, alone or in a pair.
    """
    n, positive = len(labels), labels.sum()
    held = np.bincount(terms, minlength=1 << TERM_BITS)
    toxic = np.bincount(terms, labels[rows], 1 << TERM_BITS)
    alone = np.flatnonzero((held >= 3) & (deviation(held, toxic, held * positive / max(n, 1)) > TELLING_WORD))
    chosen = np.union1d(alone, pair_terms(terms, rows, labels))
    slot = np.full(1 << TERM_BITS, -1, np.int32)
    slot[chosen] = np.arange(len(chosen))
    rng = np.random.default_rng(seed)
    machine = FactorizationMachine(slot, np.log((positive + 0.5) / (n - positive + 0.5)), np.zeros(max(1, len(chosen))), rng.normal(0, 0.01, (max(1, len(chosen)), FACTORS)))
    slots = slot[terms]
    slots, rows = slots[slots >= 0], rows[slots >= 0]
    order = np.argsort(rows, kind="stable")
    slots, begin = slots[order], np.searchsorted(rows[order], np.arange(n + 1))
    state = {name: [0.0, 0.0] for name in ("bias", "weight", "factors")}
    shuffled = np.zeros(0, np.int64)
    for step in range(1, steps + 1 if n else 1):
        shuffled = shuffled if len(shuffled) else rng.permutation(n)
        picked, shuffled = shuffled[:batch], shuffled[batch:]
        size = begin[picked + 1] - begin[picked]
        row = np.repeat(np.arange(len(picked)), size)
        own = slots[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(begin[picked], size)]
        logit, total = machine.logits(own, row, len(picked))
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[picked]) / len(picked)
        gradient = {"bias": error.sum(), "weight": np.bincount(own, error[row], len(machine.weight)) + decay * machine.weight,
                    "factors": row_sums(error[row][:, None] * (total[row] - machine.factors[own]), own, len(machine.weight)) + decay * machine.factors}
        for name, g in gradient.items():
            mean, square = state[name]
            state[name] = mean, square = [0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g ** 2]
            move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
            setattr(machine, name, getattr(machine, name) - move)
    return machine


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", per_class: int = 8_000) -> FactorizationMachine:
    """Fit on at most about ``per_class`` labelled texts of each class (1: toxic, 0: not).

    ``labels`` holds one label per ``doc_id``; null labels are left out. The sampling of the larger class is
    taken out of the bias, so scores remain probabilities for the whole table.
    """
    sample, shares = labelled_texts(docs, labels, label, key, per_class)
    table = sample.mapInArrow(_term_lists, "label int, terms array<int>").toArrow().combine_chunks()
    lists = table.column("terms").combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    labels = np.asarray(table.column("label").to_pylist(), np.float64)
    sizes = np.diff(np.asarray(lists.offsets)) if len(labels) else np.zeros(0, np.int64)
    machine = train_machine(np.asarray(lists.flatten(), np.int64), np.repeat(np.arange(len(labels)), sizes), labels)
    machine.bias += np.log(shares.get(0, 1.0) / shares.get(1, 1.0))
    return machine


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, key: str = "doc_id") -> DataFrame:
    """Probability that each whole text is toxic: one row per input row with ``doc_id`` and ``score``.

    Null, empty and wordless texts get the score of a text in which no telling
    word occurs. Repeated rows get equal scores; other columns take no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = shared.value
        for batch in batches:
            for first, offsets, data in text_chunks(batch.column("text")):
                n = len(offsets) - 1
                starts, ends, rows = word_spans(data, offsets, ALNUM)
                slots = machine.slot[(SpanHasher(data, LOWER_CODES)(starts, ends) >> np.uint64(64 - TERM_BITS)).astype(np.int64)]
                rows, slots = rows[slots >= 0], slots[slots >= 0].astype(np.int64)
                both = np.unique(rows * len(machine.weight) + slots)
                logit, _ = machine.logits(both % len(machine.weight), both // len(machine.weight), n)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, n), pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))],
                                                 ["doc_id", "score"])

    return docs.select(F.col(key).cast("long").alias("doc_id"), whole_text()).mapInArrow(score, "doc_id long, score double")
