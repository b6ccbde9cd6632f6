"""Parsing of landed observation lines (``f1;...;fn;target``).

A line is split at ``;`` with trailing empty fields dropped, as Java's
``String.split`` does. The last field is the target and must be a strict
32-bit integer; the fields before it are features, copied verbatim. Lines
delivered more than once share a ``line_id`` and are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordinal_forest.functions import band_score, decimal_value, is_decimal
from ordinal_forest.functions import split_drop_trailing, strict_int, with_fields

OK = "ok"
NO_FIELDS = "no_fields"
BAD_TARGET = "bad_target"


def distinct_lines(obs: DataFrame) -> DataFrame:
    """One row per ``line_id``; repeated deliveries of a line are identical copies.

    Because copies are whole-row identical, a row-level ``distinct`` removes
    them exactly; it plans as a hash aggregate with map-side deduplication
    (string columns are hash keys), where keeping the first row per key would
    need a sort-based aggregate. The shuffle hashes every column, so a file
    holding a large share of all lines is still spread over all tasks.
    """
    return obs.distinct()


def parse_observations(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``fields``, ``status``, ``target``, ``n_features`` and ``tokens``.

    status is ``no_fields`` when nothing is left after dropping trailing empty
    fields, ``bad_target`` when the last field is not a strict 32-bit integer
    and ``ok`` otherwise. target is set for ``ok`` lines only; n_features counts
    the fields before the target (empty ones included) and is null for
    ``no_fields``. An empty line is one empty field, so a ``bad_target``.
    """
    parsed = with_fields(df, fields=split_drop_trailing(value, ";"))
    n = F.size("fields")
    last = F.try_element_at("fields", F.lit(-1))
    tgt = F.when(n > 0, strict_int(last))
    return with_fields(
        parsed,
        status=F.when(n == 0, F.lit(NO_FIELDS)).when(tgt.isNull(), F.lit(BAD_TARGET)).otherwise(F.lit(OK)),
        target=tgt,
        n_features=F.when(n > 0, n - 1).cast("int"),
        tokens=F.when(n > 0, F.slice("fields", 1, n - 1)),
    )


def class_of(kind: str | F.Column = "kind", target: str = "target") -> F.Column:
    """Training class of a line: the banded score for fire files, the target for risk."""
    k = F.col(kind) if isinstance(kind, str) else kind
    return F.when(k == "fire", band_score(target)).when(k == "risk", F.col(target))


def numeric_features(tokens: str = "tokens") -> tuple[F.Column, F.Column]:
    """(all tokens are decimal numbers, the tokens as doubles)."""
    all_num = F.forall(F.col(tokens), lambda t: is_decimal(t))
    values = F.transform(F.col(tokens), lambda t: decimal_value(t))
    return all_num, values


def encode_libsvm(label: F.Column, tokens: str = "tokens") -> F.Column:
    """LibSVM text: the label, then ``i:token`` for each feature, from 1."""
    items = F.transform(F.col(tokens), lambda t, i: F.concat((i + 1).cast("string"), F.lit(":"), t))
    return F.concat_ws(" ", label.cast("string"), items)


def observation_vectors(obs: DataFrame) -> DataFrame:
    """Convertible lines with numeric features as labelled vectors.

    Returns ``line_id, batch, kind, landed_at, line_no, target, label,
    features`` for ``ok`` lines whose features are all decimal numbers.
    """
    parsed = parse_observations(distinct_lines(obs))
    all_num, values = numeric_features()
    return (
        parsed.filter((F.col("status") == OK) & all_num)
        .withColumn("label", class_of().cast("double"))
        .withColumn("features", values)
    )
