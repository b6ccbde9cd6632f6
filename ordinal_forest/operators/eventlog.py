"""Telemetry log events: the endpoint's log lines and the key=value messages.

The endpoint keeps one log per user, address and day. It drops events without
a user or a message, HTML-escapes both, and writes ``H:mm:ss-> message``
stamped with the arrival time in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordinal_forest.functions import DECIMAL_PATTERN, html_escape, message_field, unix_day, utc_clock, with_fields


def format_log_events(events: DataFrame) -> DataFrame:
    """``event_id, user, addr, day, line, received_at`` for events the endpoint keeps."""
    kept = events.filter(F.col("user_name").isNotNull() & F.col("msg").isNotNull())
    return kept.select(
        "event_id",
        html_escape("user_name").alias("user"),
        F.col("remote_addr").alias("addr"),
        unix_day("received_at").alias("day"),
        F.concat(utc_clock("received_at"), F.lit("-> "), html_escape("msg")).alias("line"),
        "received_at",
    )


MESSAGE_KEYS = ("job", "status", "reason", "model", "dataset", "total_error", "within_one_error")


def with_message_fields(events: DataFrame, msg: str = "msg", keys=MESSAGE_KEYS) -> DataFrame:
    """Add ``kv``: a struct of the message's first value for each key (null if absent)."""
    return with_fields(events, kv=F.struct(*[message_field(msg, k).alias(k) for k in keys]))


def training_runs(events: DataFrame) -> DataFrame:
    """Training runs reported through telemetry with numeric error rates."""
    kv = with_message_fields(events.filter(F.col("msg").isNotNull()))
    te = F.col("kv")["total_error"]
    we = F.col("kv")["within_one_error"]
    return kv.filter(
        (F.col("kv")["job"] == "train") & te.rlike(DECIMAL_PATTERN) & we.rlike(DECIMAL_PATTERN)
    ).select(
        "event_id",
        "user_name",
        "received_at",
        F.col("kv")["model"].alias("model"),
        F.col("kv")["dataset"].alias("dataset"),
        te.cast("double").alias("total_error"),
        we.cast("double").alias("within_one_error"),
    )
