"""Structured Streaming jobs: scoring, log receiving, conversion and counters.

Every job reads Parquet files as they land in a source folder, keeps its
progress and state in a checkpoint folder, and writes so that a stop and
restart at any point neither loses nor repeats output:

* the Parquet file sink records committed files in a manifest, so a replayed
  micro-batch never adds files twice;
* ``foreachBatch`` writers put each micro-batch in a folder named by its
  batch id (epoch); a batch replayed after a restart rewrites only the folder
  that the same job wrote for that epoch before, so it replaces its own output;
* repeated deliveries are recognised from state kept per key in the checkpoint,
  so no micro-batch reads what earlier ones wrote. The state lives in RocksDB,
  on the executors' disks, and may outgrow their memory.

``run_until_caught_up`` processes everything available and stops, which is
how a scheduled job drains a landing folder; the same builders run
continuously with any other trigger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ordinal_forest.functions import band_score, hour_start, unix_day
from ordinal_forest.operators.eventlog import format_log_events
from ordinal_forest.operators.forest import pad_to, vote
from ordinal_forest.operators.observations import OK, encode_libsvm, parse_observations
from ordinal_forest.operators.requests import OK as REQ_OK
from ordinal_forest.operators.requests import parse_request_data, request_status
from ordinal_forest.sources.models import Forest


def landing_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int = 1000) -> DataFrame:
    """Parquet files of a landing folder as a stream, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def start_query(writer: DataStreamWriter, checkpoint_dir: str, available_now: bool, path: str | None = None) -> StreamingQuery:
    """Start a query that keeps its state in RocksDB; the session's own choice of state store stays as it was."""
    spark = SparkSession.active()
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        writer = writer.option("checkpointLocation", checkpoint_dir)
        return (writer.trigger(availableNow=True) if available_now else writer).start(path)
    finally:
        spark.conf.set(STATE_STORE, before)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its source, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _batch_writer(out_dir: str, fn, rows=lambda batch: batch):
    """A foreachBatch function writing fn(rows(batch)) under out_dir/<name>/epoch=<id>, replacing a replay."""

    def write(df: DataFrame, batch_id: int) -> None:
        # the micro-batch feeds several branches and outputs: compute it once
        df = rows(df).persist()
        try:
            for name, part in fn(df).items():
                part.write.mode("overwrite").parquet(f"{out_dir}/{name}/epoch={batch_id}")
        finally:
            df.unpersist()

    return write


# ---------------------------------------------------------------- requests


def answer_batch(batch: DataFrame, models: DataFrame, forests: dict[str, Forest]) -> DataFrame:
    """Answers for one micro-batch of first deliveries of requests."""
    r = parse_request_data(batch).join(models, "model_name", "left")
    r = r.withColumn(
        "status", request_status(F.coalesce(F.col("known"), F.lit(False)), F.col("parsed"), F.col("n_values"),
                                 F.col("width"))
    )
    ok = F.col("status") == REQ_OK
    cols = ["request_id", "model_name", "status"]
    parts = [r.filter(~ok | ~F.col("model_name").isin(list(forests) or [""])).select(
        *cols, F.lit(None).cast("double").alias("prediction"))]
    for name, f in sorted(forests.items()):
        sub = r.filter(ok & (F.col("model_name") == name)).withColumn("_x", pad_to("values", f.width))
        parts.append(vote(f, sub, "_x", votes="_votes").select(*cols, "prediction"))
    return reduce(DataFrame.unionByName, parts)


def requests_seen(stream: DataFrame, key: str, order_col: str) -> DataFrame:
    """Each key's first row, from its earliest delivery by ``order_col``, and when the stream had the key.

    For output mode ``update``: a micro-batch gives the keys that it holds, with
    the times of the first and the last micro-batch that held them.
    """
    rest = [c for c in stream.columns if c != key]
    return stream.withColumn("_batch_at", F.current_timestamp()).groupBy(key).agg(
        F.min_by(F.struct(*rest), F.col(order_col)).alias("_first"), F.min("_batch_at").alias("_from"), F.max("_batch_at").alias("_to"))


def first_deliveries(batch: DataFrame) -> DataFrame:
    """The rows of a micro-batch of ``requests_seen`` whose key no earlier one held.

    Spark logs a micro-batch's time, so a replay after a restart gives the same rows.
    They are dealt anew: Spark cannot cache rows still in the order of the stream's key.
    """
    key = batch.columns[0]
    return batch.where("_from = _to").select(key, "_first.*").repartition(key)


def start_request_scoring(spark: SparkSession, source_dir: str, schema: StructType, models: DataFrame,
                          forests: dict[str, Forest], out_dir: str, checkpoint_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    """Answer each request once, from its earliest delivery, into out_dir/answers.

    ``models`` is the catalog with ``model_name, width, known``; it is small
    and fixed and is joined to every micro-batch.
    """
    models = models.select("model_name", "width", "known")
    seen = requests_seen(landing_stream(spark, source_dir, schema), "request_id", "received_at")
    write = _batch_writer(out_dir, lambda firsts: {"answers": answer_batch(firsts, models, forests)}, first_deliveries)
    return start_query(seen.writeStream.outputMode("update").foreachBatch(write), checkpoint_dir, available_now)


def read_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/answers").drop("epoch")


# ---------------------------------------------------------------- log events


def start_log_receiver(spark: SparkSession, source_dir: str, schema: StructType, log_dir: str,
                       checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append escaped log lines, partitioned by day, exactly once (file sink manifest)."""
    lines = format_log_events(landing_stream(spark, source_dir, schema)).drop("received_at")
    return start_query(lines.writeStream.format("parquet").partitionBy("day").outputMode("append"), checkpoint_dir, available_now, log_dir)


def start_hourly_user_counts(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str,
                             checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Events per UTC hour of arrival and user, for events the endpoint keeps.

    The running counts live in the state store. A micro-batch writes only the
    counts that it changed, so a late event writes one row for its own hour.
    """
    ev = landing_stream(spark, source_dir, schema).filter(
        F.col("user_name").isNotNull() & F.col("msg").isNotNull()
    )
    counts = ev.groupBy(hour_start("received_at").alias("window_start"), "user_name").agg(
        F.count(F.lit(1)).alias("n_events")
    )
    write = _batch_writer(out_dir, lambda batch: {"counts": batch})
    return start_query(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint_dir, available_now)


def hourly_user_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current counts: they only grow, so the largest written for an hour and user is the latest."""
    return spark.read.parquet(f"{out_dir}/counts").groupBy("window_start", "user_name").agg(F.max("n_events").alias("n_events"))


# ---------------------------------------------------------------- requests per hour


def start_hourly_request_counts(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str,
                                checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Record each request's earliest delivery once, in out_dir/requests.

    ``hourly_request_counts`` then counts distinct requests per UTC hour of
    request time and model, so late repeats never count twice.
    """
    requests = landing_stream(spark, source_dir, schema).select("request_id", "model_name", "requested_at", "received_at")
    write = _batch_writer(out_dir, lambda firsts: {"requests": firsts}, first_deliveries)
    return start_query(requests_seen(requests, "request_id", "received_at").writeStream.outputMode("update").foreachBatch(write), checkpoint_dir, available_now)


def hourly_request_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Distinct requests per UTC hour of request time and model, from the ledger."""
    led = spark.read.parquet(f"{out_dir}/requests")
    return led.groupBy(hour_start("requested_at").alias("window_start"), "model_name").agg(
        F.count(F.lit(1)).alias("n_requests"))


# ---------------------------------------------------------------- observation lines


def convert_batch(batch: DataFrame) -> dict[str, DataFrame]:
    """Converted and quarantined lines of one micro-batch of first deliveries."""
    p = parse_observations(batch)
    label = F.when(F.col("kind") == "fire", band_score("target")).when(F.col("kind") == "risk", F.col("target"))
    good = (F.col("status") == OK) & label.isNotNull()
    out = p.select(
        "line_id", "batch",
        F.when(good, F.lit("ok")).otherwise(F.lit("quarantined")).alias("status"),
        F.when(good, encode_libsvm(label)).alias("line"),
        "value", "line_no",
    )
    return {
        "converted": out.filter(F.col("status") == "ok").select("line_id", "batch", "status", "line"),
        "quarantine": out.filter(F.col("status") != "ok").select("line_id", "batch", "line_no", "value"),
    }


def start_line_conversion(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str,
                          checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Convert lines to LibSVM as they land; unparsable lines go to a quarantine table."""
    firsts = landing_stream(spark, source_dir, schema).dropDuplicates(["line_id"])
    return start_query(firsts.writeStream.foreachBatch(_batch_writer(out_dir, convert_batch)), checkpoint_dir, available_now)


def read_conversion(spark: SparkSession, out_dir: str) -> DataFrame:
    """All converted lines plus quarantined ones (with a null line)."""
    conv = spark.read.parquet(f"{out_dir}/converted").drop("epoch")
    quar = spark.read.parquet(f"{out_dir}/quarantine").select(
        "line_id", "batch", F.lit("quarantined").alias("status"), F.lit(None).cast("string").alias("line")
    )
    return conv.unionByName(quar)


def start_line_ledger(spark: SparkSession, source_dir: str, schema: StructType, ledger_dir: str,
                      checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Land each observation line once (file sink manifest) as a ledger of arrivals."""
    firsts = landing_stream(spark, source_dir, schema).dropDuplicates(["line_id"]).select(
        "line_id", F.col("batch").alias("file"), "landed_at"
    )
    return start_query(firsts.writeStream.format("parquet").outputMode("append"), checkpoint_dir, available_now, ledger_dir)


def daily_counts_from_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per file: day of its first line, lines, and lines landing 24 hours or more after it."""
    led = spark.read.parquet(ledger_dir)
    first = led.groupBy("file").agg(F.min("landed_at").alias("first_at"))
    j = led.join(first, "file")
    late = (F.unix_micros("landed_at") - F.unix_micros("first_at")) >= F.lit(86_400_000_000)
    return j.groupBy("file", "first_at").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(late).alias("n_late")
    ).select(F.col("file").alias("batch"), unix_day("first_at").alias("batch_day"), "n_lines", "n_late")
