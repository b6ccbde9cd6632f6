"""Column expressions for the text formats the classifier consumes.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so the work stays inside the JVM and whole-stage codegen where
Spark supports it. Regular expressions use ``\\A`` and ``\\z`` rather than
``^`` and ``$``: in Java's regex dialect ``$`` also matches before a final
line terminator, which would let ``"20\\r"`` pass as an integer.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, then ASCII digits: what Integer.valueOf accepts.
STRICT_INT_PATTERN = r"\A[+-]?[0-9]+\z"
# A decimal number: optional sign, digits with an optional fraction (or a
# fraction alone), optional exponent. No spaces, no decimal commas.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_drop_trailing(value: Column | str, sep: str) -> Column:
    """Split at a one-character separator, dropping trailing empty fields.

    This is how Java's ``String.split`` behaves: ``"1;2;30;;"`` gives three
    fields, ``";;;"`` gives none and ``""`` one empty field; inner empty fields
    stay. Returns an empty array when nothing is left and null for null input.
    """
    v = col_of(value)
    esc = "\\" + sep
    trimmed = F.rtrim(v, F.lit(sep))
    return F.when(v.isNull(), F.lit(None)).when(
        (trimmed == "") & (v != ""), F.array().cast("array<string>")
    ).otherwise(F.split(trimmed, esc, -1))


def strict_int(token: Column | str) -> Column:
    """The 32-bit integer a token spells, or null.

    Accepts an optional sign and ASCII digits only (``+007`` is 7); padding,
    fractions, non-ASCII digits and values outside 32 bits give null.
    """
    t = col_of(token)
    as_long = t.try_cast("bigint")
    return F.when(
        t.rlike(STRICT_INT_PATTERN) & as_long.between(INT32_MIN, INT32_MAX),
        as_long.cast("int"),
    )


def is_decimal(token: Column | str) -> Column:
    """True when the token is a plain decimal number (see DECIMAL_PATTERN)."""
    return col_of(token).rlike(DECIMAL_PATTERN)


def decimal_value(token: Column | str) -> Column:
    """The double a decimal token spells, null when it is not one."""
    t = col_of(token)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def html_escape(s: Column | str) -> Column:
    """Escape ``&`` first, then ``<``, ``>`` and ``"``; the single quote stays."""
    c = col_of(s)
    for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        c = F.replace(c, F.lit(a), F.lit(b))
    return c


def html_unescape(s: Column | str) -> Column:
    """Undo ``html_escape`` once: ``&amp;`` comes last, so an escaped escape is not undone twice."""
    c = col_of(s)
    for a, b in (("&quot;", '"'), ("&gt;", ">"), ("&lt;", "<"), ("&amp;", "&")):
        c = F.replace(c, F.lit(a), F.lit(b))
    return c


def band_score(score: Column | str, edges=(20, 40, 60, 80)) -> Column:
    """Right-closed hazard bands: <=20 -> 1, <=40 -> 2, ... above the last -> 5.

    Both ends are unbounded; null stays null (no closing ``otherwise``).
    """
    s = col_of(score)
    expr = None
    for k, edge in enumerate(edges, start=1):
        expr = F.when(s <= edge, F.lit(k)) if expr is None else expr.when(s <= edge, F.lit(k))
    return expr.when(s > edges[-1], F.lit(len(edges) + 1))


def message_field(text: Column | str, key: str) -> Column:
    """Value of the first ``key=value`` line of a multi-line message, null if absent.

    Lines are split at ``\n`` only; the key is the text before the line's
    first ``=`` (case-sensitive) and the value everything after it, verbatim.
    One regular-expression scan per key keeps long messages linear.
    """
    t = col_of(text)
    pattern = f"(?md)^{re.escape(key)}=(.*)$"
    return F.when(t.rlike(f"(?md)^{re.escape(key)}="), F.regexp_extract(t, pattern, 1))


def with_fields(df, **cols: Column):
    """Add columns computed once per row, behind a lateral view.

    The columns are produced by ``inline`` over a one-element array of a
    struct. Catalyst cannot push a filter on them below the generator or fold
    them into later projections, so an expensive expression (a regex split, a
    model's scoring function) runs once per row even when later steps filter
    on it or use it several times.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))
