"""Time expressions that do not depend on the session time zone.

Log days, hourly windows and week numbers are defined in UTC. Spark's
``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``, so these
helpers work from epoch seconds instead and give the same answer whatever the
caller's session is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordinal_forest.functions.text import col_of


def unix_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / 86400).cast("int"))


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp, as a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col_of(ts)) / 3600) * 3600)


def utc_clock(ts: Column | str) -> Column:
    """UTC wall-clock time as ``H:mm:ss`` (hour without a leading zero)."""
    secs = F.pmod(F.unix_seconds(col_of(ts)), F.lit(86400))
    return F.format_string(
        "%d:%02d:%02d",
        F.floor(secs / 3600).cast("int"),
        F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int"),
        F.pmod(secs, F.lit(60)).cast("int"),
    )


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    micros = F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
