"""Jobs over telemetry events received by the log endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordinal_forest.functions import html_unescape, unix_day
from ordinal_forest.functions.time import seconds_between
from ordinal_forest.operators.eventlog import format_log_events, training_runs, with_message_fields
from ordinal_forest.plans.common import materialize
from ordinal_forest.sources.tables import new_output_path, read_table

#: How a record of a log file begins: the time, without a leading zero in its hour, and an arrow.
RECORD_START = r"(1?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])-> "


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "log_events")


def write_log_partitioned(lines: DataFrame, path: str) -> None:
    """Append log lines to a log partitioned by day; user and address stay columns.

    Partitioning by user and address as well would make one tiny file per
    user, address and day; a day partition keeps files large.
    """
    lines.select("event_id", "user", "addr", "line", "day").write.mode("append").partitionBy("day").parquet(path)


def receive_log_events(spark: SparkSession, base_dir: str, log_path: str | None = None) -> DataFrame:
    """Log lines the endpoint keeps, appended to a day-partitioned log."""
    done = materialize(spark, format_log_events(_events(spark, base_dir)).drop("received_at"), "log_lines")
    write_log_partitioned(done, log_path or new_output_path(spark, "event_log"))
    return done.select("event_id", "user", "addr", "day", "line")


def log_file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-user, per-address, per-day log files with line and byte counts."""
    lines = format_log_events(_events(spark, base_dir))
    return lines.groupBy("user", "addr", "day").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("n_bytes"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )


def user_activity_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, distinct addresses and empty messages per user and day."""
    e = _events(spark, base_dir).filter(F.col("user_name").isNotNull())
    return e.groupBy("user_name", unix_day("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("remote_addr").alias("n_addrs"),
        F.count_if(F.col("msg").isNull()).alias("n_null_msg"),
    )


def telemetry_run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training runs reported through telemetry with their reported error rates."""
    return training_runs(_events(spark, base_dir))


def telemetry_job_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per day, job kind and reported status."""
    kv = with_message_fields(_events(spark, base_dir).filter(F.col("msg").isNotNull()))
    return kv.groupBy(
        unix_day("received_at").alias("day"), F.col("kv")["job"].alias("job"), F.col("kv")["status"].alias("status")
    ).agg(F.count(F.lit(1)).alias("n_events"), F.count_distinct("user_name").alias("n_users"))


def dropped_log_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: events, those the endpoint drops, and empty ones it keeps."""
    u, m = F.col("user_name"), F.col("msg")
    return _events(spark, base_dir).groupBy(unix_day("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(u.isNull()).alias("n_null_user"),
        F.count_if(m.isNull()).alias("n_null_msg"),
        F.count_if(u.isNull() | m.isNull()).alias("n_dropped"),
        F.count_if(u.isNotNull() & m.isNotNull() & ((u == "") | (m == ""))).alias("n_empty_kept"),
    )


def late_log_events(spark: SparkSession, base_dir: str, lag_seconds: int = 6 * 3600) -> DataFrame:
    """Events that reached the endpoint more than the lag after the client sent them."""
    e = _events(spark, base_dir).filter(F.col("sent_at").isNotNull())
    micros = F.unix_micros("received_at") - F.unix_micros("sent_at")
    return e.filter(micros > F.lit(lag_seconds * 1_000_000)).select(
        "event_id", "user_name", "sent_at", "received_at",
        seconds_between("received_at", "sent_at").alias("lag_seconds"),
        unix_day("sent_at").alias("sent_day"), unix_day("received_at").alias("log_day"),
    )


def user_multi_address(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users seen from more than one address, with the sorted addresses."""
    e = _events(spark, base_dir).filter(F.col("user_name").isNotNull())
    per = e.groupBy("user_name", "remote_addr").agg(F.count(F.lit(1)).alias("n"))
    return (
        per.groupBy("user_name")
        .agg(
            F.count(F.lit(1)).alias("n_addrs"),
            F.sort_array(F.collect_list("remote_addr")).alias("addrs"),
            F.sum("n").alias("n_events"),
        )
        .filter(F.col("n_addrs") >= 2)
    )


def failure_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure reasons per job kind, digits folded to '#', with users and time span."""
    kv = with_message_fields(_events(spark, base_dir).filter(F.col("msg").isNotNull()))
    failed = kv.filter(F.col("kv")["status"] == "failed")
    reason = F.regexp_replace(
        F.regexp_replace(F.col("kv")["reason"], "[0-9]+", "#"), r"\A\s+|\s+\z", ""
    )
    return failed.groupBy(F.col("kv")["job"].alias("job"), reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("user_name").alias("n_users"),
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"),
    )


def run_reports_vs_model_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogued forests matched by dataset to reported training runs."""
    runs = training_runs(_events(spark, base_dir)).filter(F.col("dataset").isNotNull())
    per_ds = runs.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_runs"), F.min("total_error").alias("min_total_error"),
        F.max("total_error").alias("max_total_error"), F.max("received_at").alias("last_run_at"),
    )
    models = read_table(spark, base_dir, "forest_models").select("model_name", "dataset")
    return models.join(per_ds, "dataset").select(
        "model_name", "dataset", "n_runs", "min_total_error", "max_total_error", "last_run_at"
    )


def write_log_files(lines: DataFrame, path: str) -> None:
    """Write log lines as the texts of the endpoint's files, ``<user>_<addr>_<yyyy-MM-dd>.txt``.

    A table of ``file, block, text`` holds them, since a folder or object for
    every user, address and day would be far too many. A block is what a file
    received in one minute, so a busy file is written and read by many tasks; its
    text is that of its blocks, in order.
    """
    name = F.concat("user", F.lit("_"), "addr", F.lit("_"), F.date_format("day", "yyyy-MM-dd"), F.lit(".txt"))
    minute = F.floor(F.unix_seconds("received_at") / 60)
    blocks = lines.groupBy(name.alias("file"), minute.alias("block")).agg(F.array_sort(F.collect_list(F.struct("received_at", "event_id", "line"))).alias("lines"))
    blocks.select("file", "block", F.concat(F.array_join("lines.line", "\n"), F.lit("\n")).alias("text")).write.parquet(path)


def scan_log_files(spark: SparkSession, path: str) -> DataFrame:
    """The endpoint's own text files at ``path`` as ``file, block, text``, one block each."""
    return spark.read.text(path, wholetext=True).select(F.col("_metadata.file_name").alias("file"), F.lit(0).cast("long").alias("block"), F.col("value").alias("text"))


def log_records(files: DataFrame) -> DataFrame:
    """Recover telemetry messages from ``file, block, text``, where blocks end with a record.

    A record runs from a line that begins with a time and an arrow to the next
    such line, so messages may span lines. Text before a file's first record is
    left out.
    """
    pieces = F.filter(F.split("text", rf"(?<=\n)(?={RECORD_START})"), lambda p: p.rlike(rf"\A{RECORD_START}"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # texts stay out of the window over a whole file
    counts = files.select("file", "block", F.size(pieces).alias("n")).select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    records = files.select("file", "block", F.posexplode(pieces).alias("i", "piece")).join(counts, ["file", "block"])
    name, clock = r"(?s)\A(.*)_([^_]*)_([^_]*)\.txt\z", rf"\A{RECORD_START}"
    day = F.unix_date(F.regexp_extract("file", name, 3).cast("date"))
    hours, minutes, seconds = (F.regexp_extract("piece", clock, g).cast("long") for g in (1, 2, 3))
    msg = F.regexp_replace(F.regexp_replace("piece", clock, ""), r"\n\z", "")
    return records.select(
        "file", (F.col("before") + F.col("i") + 1).alias("record_no"), html_unescape(F.regexp_extract("file", name, 1)).alias("user_name"),
        F.regexp_extract("file", name, 2).alias("addr"), F.timestamp_seconds(day.cast("long") * 86400 + hours * 3600 + minutes * 60 + seconds).alias("logged_at"),
        html_unescape(msg).alias("msg"))


def read_log_files(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write the endpoint's log files, then read every message back from their names and text alone."""
    path = path or new_output_path(spark, "log_files")
    write_log_files(format_log_events(_events(spark, base_dir)), path)
    return log_records(spark.read.parquet(path))
