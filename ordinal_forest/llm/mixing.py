"""Mixing domains to target weights when a document may belong to several.

A classifier fitted on a labelled table predicts how much of each document
belongs to each domain. Projected-gradient least squares then finds a rate for
every document, so that the expected tokens of each domain match the targets,
and the rates become whole copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordinal_forest.llm.sampling import sample_per_class
from ordinal_forest.llm.scratch import write_once
from ordinal_forest.llm.text import LOWER_CODES, SpanHasher, row_sums, text_chunks, whole_text, word_spans, ALNUM

TERM_BITS = 16
#: Words of evidence beyond which a longer text adds no certainty.
FULL_EVIDENCE = 20.0


def _terms(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, rows = word_spans(data, offsets, ALNUM)
    return (SpanHasher(data, LOWER_CODES)(starts, ends) >> np.uint64(64 - TERM_BITS)).astype(np.int64), rows


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.column("domain").dictionary_encode()
        codes, totals = np.asarray(names.indices, np.int64), np.zeros(len(names.dictionary) << TERM_BITS, np.int64)
        for first, offsets, data in text_chunks(batch.column("text")):
            terms, rows = _terms(offsets, data)
            totals += np.bincount(terms + (codes[first + rows] << TERM_BITS), minlength=len(totals))
        (found,) = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([names.dictionary.take(pa.array(found >> TERM_BITS)), pa.array(found & (1 << TERM_BITS) - 1), pa.array(totals[found])],
                                         ["domain", "term", "n"])


def fit_domains(labelled: DataFrame, domain: str, key: str = "doc_id", per_domain: int = 4_000) -> tuple[list[str], np.ndarray]:
    """Fit a multinomial model of each domain's words on at most about ``per_domain`` labelled rows each.

    Returns the domain names and, per hashed term, its log probability in each
    domain. Rows without a domain are left out.
    """
    rows = labelled.select(F.col(key).alias("doc_id"), F.col(domain).cast("string").alias("domain"), whole_text())
    sample, shares = sample_per_class(rows, "domain", "doc_id", per_domain)
    names = sorted(shares)
    counts = np.full((1 << TERM_BITS, max(1, len(names))), 0.05)
    found = sample.select("domain", "text").mapInArrow(_count_terms, "domain string, term long, n long")
    table = found.groupBy("domain", "term").agg(F.sum("n").alias("n")).toPandas()
    if len(table):
        counts[table["term"].to_numpy(), [names.index(d) for d in table["domain"]]] += table["n"].to_numpy()
    return names, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def domain_posteriors(docs: DataFrame, model: tuple[list[str], np.ndarray], key: str = "doc_id") -> DataFrame:
    """Per document: ``doc_id``, ``mark`` (hash of the row), ``n_tokens`` (words and an end marker) and ``membership``.

    ``membership`` holds one probability per domain and sums to 1; texts
    without words belong to all domains alike.
    """
    names, weights = model
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            for first, offsets, data in text_chunks(batch.column("text")):
                terms, rows = _terms(offsets, data)
                n = len(offsets) - 1
                words = np.bincount(rows, minlength=n)
                score = row_sums(weights[terms], rows, n) / np.maximum(words, 1)[:, None]
                score *= np.minimum(words, FULL_EVIDENCE)[:, None]
                share = np.exp(score - score.max(axis=1, keepdims=True))
                share /= share.sum(axis=1, keepdims=True)
                values = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * share.shape[1], share.astype(np.float64).ravel())
                part = batch.slice(first, n)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("mark"), pa.array(words + 1), values],
                                                 ["doc_id", "mark", "n_tokens", "membership"])

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.xxhash64(key, "text").alias("mark"), whole_text())
    return rows.mapInArrow(predict, "doc_id long, mark long, n_tokens long, membership array<double>")


def _rates(membership: np.ndarray, steps: np.ndarray, least: float) -> np.ndarray:
    rate = np.full(len(membership), max(1.0, least))
    for step in steps:
        rate = np.maximum(least, rate - membership @ step)
    return rate


def fit_rates(members: DataFrame, targets: np.ndarray, least_rate: float = 0.0, steps: int = 40,
              tolerance: float = 1e-3) -> np.ndarray:
    """Projected-gradient steps whose replay gives every document's rate.

    ``targets`` are shares per domain, summing to 1. The wanted total is the
    smallest at which no domain needs fewer tokens than ``least_rate`` leaves
    it, or today's total when rates may fall to 0. Each pass sums the expected
    tokens per domain over all documents; only that sum reaches the driver.
    """
    k = len(targets)

    def gather(past: np.ndarray, squares: bool) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(k + k * k * squares)
            for batch in batches:
                share = batch.column("membership").flatten().to_numpy(zero_copy_only=False).reshape(-1, k)
                tokens = batch.column("n_tokens").to_numpy(zero_copy_only=False)
                mass = (share * (tokens * _rates(share, past, least_rate))[:, None]).sum(axis=0)
                total += np.concatenate([mass, (share.T @ (share * tokens[:, None])).ravel()]) if squares else mass
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "x": total})

        sums = members.mapInArrow(add, "at long, x double").groupBy("at").agg(F.sum("x").alias("x")).collect()
        out = np.zeros(k + k * k * squares)
        for row in sums:
            out[row["at"]] = row["x"]
        return out

    past = np.zeros((0, k))
    first = gather(past, True)
    mass, gram = first[:k], first[k:].reshape(k, k)
    if not mass.sum():
        return past
    kept = np.where(targets > 0, mass / np.maximum(targets, 1e-12), 0.0)
    total = max(mass.sum(), kept.max() if least_rate else 0.0)
    wanted = targets * total
    scale = 1.0 / np.maximum(mass, mass.sum() * 1e-9)
    pace = 1.0 / np.linalg.eigvalsh(np.sqrt(scale)[:, None] * gram * np.sqrt(scale)).max()
    for _ in range(steps):
        if np.abs(mass - wanted).max() <= tolerance * total:
            break
        past = np.vstack([past, pace * scale * (mass - wanted)])
        mass = gather(past, False)
    return past


def mix_to_targets(docs: DataFrame, labelled: DataFrame, domain: str, targets: dict[str, float], least_rate: float = 0.0,
                   key: str = "doc_id") -> DataFrame:
    """Rates and whole copies that bring the expected domain tokens to ``targets``.

    Returns one row per input row: ``doc_id``, ``mark``, ``n_tokens``,
    ``membership``, ``rate`` (0 or more, at least ``least_rate``) and ``copies``
    (the rate rounded up or down by a hash of the row, so that its mean is the
    rate). Domains without a target get weight 0; targets are scaled to sum to
    1, and those of domains that the labelled table lacks are ignored. Equal
    rows get equal rates. With an empty labelled table every rate is 1.
    """
    model = fit_domains(labelled, domain, key)
    members = write_once(domain_posteriors(docs, model, key), "membership")
    wanted = np.array([float(targets.get(name, 0.0)) for name in model[0]])
    past = fit_rates(members, wanted / wanted.sum(), least_rate) if wanted.sum() > 0 else np.zeros((0, max(1, len(wanted))))
    k = past.shape[1]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            share = batch.column("membership").flatten().to_numpy(zero_copy_only=False).reshape(-1, k)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_rates(share, past, least_rate))], [*batch.schema.names, "rate"])

    rated = members.mapInArrow(apply, "doc_id long, mark long, n_tokens long, membership array<double>, rate double")
    chance = F.pmod(F.xxhash64("mark", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    copies = F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")
    return rated.withColumn("copies", copies.cast("int"))
