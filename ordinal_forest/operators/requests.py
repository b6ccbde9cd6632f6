"""Scoring requests: deduplication, parsing of comma-separated vectors, status.

A request may be retried (same id, model, client, data and request time, a
later arrival) or delivered twice; every request is answered once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordinal_forest.functions import DECIMAL_PATTERN, split_drop_trailing, with_fields

OK = "ok"
UNKNOWN_MODEL = "unknown_model"
BAD_NUMBER = "bad_number"
TOO_SHORT = "too_short"


def distinct_requests(requests: DataFrame, arrivals: bool = False) -> DataFrame:
    """One row per request_id, as first delivered, with the number of its rows.

    The earliest delivery is the one answered: model, client, data and request
    time come from the row with the smallest ``received_at`` (rows equal in
    request id and arrival time are copies, so that row is unique). Grouping
    is on ``request_id``, spread evenly; retries of one request are few.
    ``arrivals`` adds ``n_arrivals``, the distinct arrival times, which takes a
    second shuffle.
    """
    first = F.min_by(F.struct("model_name", "client", "data", "requested_at"), F.col("received_at"))
    counts = [F.count_distinct("received_at").alias("n_arrivals")] if arrivals else []
    return requests.groupBy("request_id").agg(
        first.alias("_first"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("n_rows"),
        *counts,
    ).select(
        "request_id", "_first.model_name", "_first.client", "_first.data", "_first.requested_at",
        "first_received_at", "last_received_at", "n_rows", *(["n_arrivals"] if arrivals else []),
    )


def parse_request_data(df: DataFrame, data: str = "data") -> DataFrame:
    """Add ``values`` (array<double>, null unless all parse), ``n_values`` and ``parsed``.

    The text is split at ``,`` with trailing empty fields dropped; each field is
    trimmed of white space and must be a decimal number. Null or empty text does
    not parse; text of commas only parses to no values.
    """
    d = F.col(data)
    fields = F.transform(
        split_drop_trailing(d, ","), lambda f: F.regexp_replace(f, r"\A\s+|\s+\z", "")
    )
    out = with_fields(df, _f=F.when(d.isNotNull() & (d != ""), fields))
    f = F.col("_f")
    parsed = F.coalesce(f.isNotNull() & F.forall(f, lambda x: x.rlike(DECIMAL_PATTERN)), F.lit(False))
    return with_fields(
        out,
        parsed=parsed,
        n_values=F.when(f.isNotNull(), F.size(f)).cast("int"),
        values=F.when(parsed, F.transform(f, lambda x: x.cast("double"))),
    ).drop("_f")


def request_status(known: F.Column, parsed: F.Column, n_values: F.Column, width: F.Column) -> F.Column:
    """unknown_model, else bad_number, else too_short (fewer values than the width), else ok."""
    return (
        F.when(~known, F.lit(UNKNOWN_MODEL))
        .when(~parsed, F.lit(BAD_NUMBER))
        .when(n_values < F.coalesce(width, F.lit(0)), F.lit(TOO_SHORT))
        .otherwise(F.lit(OK))
    )
