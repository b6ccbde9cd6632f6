"""Parsing and validation of LibSVM training lines (``label i:v i:v ...``).

Blank lines, lines of spaces and ``#`` comments are skipped. A data line is
valid when its label is a decimal number and every further item is
``index:value`` with a whole index from 1, strictly ascending, and a decimal
value. Anything else is bad, so one malformed line never fails a whole job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordinal_forest.functions.text import DECIMAL_PATTERN, with_fields

OK = "ok"
SKIPPED = "skipped"
BAD = "bad"

_DEC = DECIMAL_PATTERN[2:-2]  # the pattern without its \A ... \z anchors
PAIR_PATTERN = rf"\A[0-9]+:{_DEC}\z"


def _strictly_ascending(idx: Column) -> Column:
    n = F.size(idx)
    tail = F.slice(idx, 2, F.greatest(n - 1, F.lit(0)))
    head = F.slice(idx, 1, F.greatest(n - 1, F.lit(0)))
    return F.forall(F.zip_with(tail, head, lambda a, b: a > b), lambda ok: ok)


def parse_libsvm(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``status``, ``label``, ``indices`` and ``values`` (the last three only when ok)."""
    v = F.col(value)
    df = with_fields(
        df,
        _skip=v.rlike(r"\A *\z") | v.rlike(r"\A *#"),
        _items=F.split(F.regexp_replace(v, r"\A +| +\z", ""), " +", -1),
    )
    items = F.col("_items")
    pairs = F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0)))
    label_tok = F.element_at(items, 1)
    df = with_fields(
        df,
        _shape_ok=~F.col("_skip")
        & F.forall(pairs, lambda p: p.rlike(PAIR_PATTERN))
        & label_tok.rlike(DECIMAL_PATTERN),
        _idx=F.transform(pairs, lambda p: F.substring_index(p, ":", 1).try_cast("int")),
        _vals=F.transform(pairs, lambda p: F.substring(p, F.instr(p, ":") + 1, F.lit(1 << 30)).try_cast("double")),
        _label=label_tok.try_cast("double"),
    )
    idx = F.col("_idx")
    ok = F.col("_shape_ok") & F.forall(idx, lambda i: i.isNotNull() & (i >= 1)) & _strictly_ascending(idx)
    status = F.when(F.col("_skip"), F.lit(SKIPPED)).when(ok, F.lit(OK)).otherwise(F.lit(BAD))
    is_ok = ok & ~F.col("_skip")
    return with_fields(
        df,
        status=status,
        label=F.when(is_ok, F.col("_label")),
        indices=F.when(is_ok, idx),
        values=F.when(is_ok, F.col("_vals")),
    ).drop("_skip", "_items", "_shape_ok", "_idx", "_vals", "_label")


def valid_libsvm(lines: DataFrame) -> DataFrame:
    """Valid data lines only, with ``label``, ``indices`` and ``values``."""
    return parse_libsvm(lines).filter(F.col("status") == OK)


def dense_features(indices: str, values: str, width: Column | int) -> Column:
    """A dense array of ``width`` doubles: value of index i at position i-1, 0 where absent."""
    w = F.lit(width) if isinstance(width, int) else width
    m = F.map_from_arrays(F.col(indices), F.col(values))
    # the map is built from the row's own columns; callers keep indices and
    # values as plain columns (see parse_libsvm), so it is not re-parsed per position
    return F.when(
        w > 0,
        F.transform(F.sequence(F.lit(1), w), lambda i: F.coalesce(F.try_element_at(m, i), F.lit(0.0))),
    ).otherwise(F.array().cast("array<double>"))
