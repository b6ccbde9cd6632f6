"""Bounded samples of labelled rows, for models small enough to fit in one process."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordinal_forest.llm.text import whole_text

_SLOTS = 1 << 30


def sample_per_class(rows: DataFrame, label: str, key: str, per_class: int) -> tuple[DataFrame, dict]:
    """Keep about ``per_class`` rows of each label, chosen by a hash of ``key``.

    Labels must have few distinct values. Returns the sample and, for each
    label, the share of its rows that the sample holds. The choice depends on
    the rows alone, so a repeated or restarted run draws the same sample.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    shares = {k: min(1.0, per_class / n) for k, n in counts.items()}
    if not shares:
        return rows.where(F.lit(False)), {}
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col(label)]
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(_SLOTS))
    return rows.where(F.col(label).isNotNull() & (slot < share * _SLOTS)), shares


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, key: str, per_class: int) -> tuple[DataFrame, dict]:
    """Texts and labels (as ``label``) of about ``per_class`` documents of each label, and the sampled shares.

    The sample is drawn from the labels alone, so it is small enough to send to
    every executor and the texts stay where they are.
    """
    rows = labels.select(F.col(key).alias("doc_id"), F.col(label).cast("int").alias("label"))
    sample, shares = sample_per_class(rows, "label", "doc_id", per_class)
    return docs.select(F.col(key).alias("doc_id"), whole_text()).join(F.broadcast(sample), "doc_id").select("label", "text"), shares
