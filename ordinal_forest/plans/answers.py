"""Jobs over the answers written to scoring requests: audits, latency and hazard alarms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordinal_forest.functions import unix_day
from ordinal_forest.operators.quantiles import exact_quantiles
from ordinal_forest.operators.requests import OK, distinct_requests
from ordinal_forest.plans.requests import answered_requests, request_statuses
from ordinal_forest.sources.tables import read_table

#: Forests for the five fire bands declare six classes, 0 to 5.
FIRE_CLASSES, HIGHEST_BAND = 6, 5
#: Seconds of one client's requests that are put in order at once.
SLICE_SECONDS = 3600


def audit_written_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold the answers written against the requests received.

    A request with status ok is due one answer, however often it was sent, and
    any other request none. Answers to ids never received are ``stray``.
    """
    requests = request_statuses(spark, base_dir).select("request_id", "status")
    written = read_table(spark, base_dir, "answer_writes").groupBy("request_id").agg(F.count("*").alias("n_answers"))
    both = requests.join(written, "request_id", "full").withColumn("n_answers", F.coalesce("n_answers", F.lit(0).cast("long")))
    due, n = F.col("status") == OK, F.col("n_answers")
    verdict = (F.when(F.col("status").isNull(), "stray").when(due & (n == 0), "missing").when(due & (n > 1), "repeated")
               .when(~due & (n > 0), "unexpected").otherwise("right"))
    return both.select("request_id", "status", "n_answers", verdict.alias("verdict"))


def answers_latency_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time from a request's first arrival to its first answer, per day of arrival and client.

    Clocks differ, so a latency can be negative. Quantiles are exact.
    """
    requests = distinct_requests(read_table(spark, base_dir, "score_requests"))
    written = read_table(spark, base_dir, "answer_writes").groupBy("request_id").agg(F.min("written_at").alias("written_at"))
    latency = F.unix_micros("written_at") - F.unix_micros("first_received_at")
    name = F.coalesce(F.concat(F.lit("client "), "client"), F.lit(""))  # null clients are one group
    timed = requests.join(written, "request_id", "left").select(unix_day("first_received_at").alias("day"), "client", name.alias("name"), latency.alias("latency"))
    totals = timed.groupBy("day", "name").agg(
        F.first("client").alias("client"), F.count("*").alias("n_requests"), F.count("latency").alias("n_answered"),
        (F.avg("latency") / 1e6).alias("mean_seconds"), (F.max("latency") / 1e6).alias("max_seconds"))
    ranked = exact_quantiles(timed, ["day", "name"], "latency", {"median": 50, "p95": 95})
    return totals.join(ranked, ["day", "name"], "left").select(
        "day", "client", "n_requests", "n_answered", "mean_seconds", (F.col("median") / 1e6).alias("median_seconds"), (F.col("p95") / 1e6).alias("p95_seconds"), "max_seconds")


def runs_of(rows: DataFrame, flag: str, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Longest runs of consecutive rows of each client for which ``flag`` is true.

    ``rows`` has ``client``, ``requested_at`` and ``request_id``, by which each
    client's rows are put in order. No client needs to fit one task: rows are
    ordered within slices of time, and only the runs at a slice's edges, two at
    most, are then joined across slices.
    """
    sliced = rows.withColumn("slice", F.floor(F.unix_seconds("requested_at") / slice_seconds))
    within = Window.partitionBy("client", "slice")
    others = F.when(F.col(flag), 0).otherwise(1)
    marked = sliced.withColumn("passed", F.sum(others).over(within.orderBy("requested_at", "request_id"))).withColumn("all", F.sum(others).over(within))
    runs = marked.where(flag).groupBy("client", "slice", "passed", "all").agg(
        F.min(F.struct("requested_at", "request_id")).alias("first"), F.max("requested_at").alias("ended_at"), F.count("*").alias("n_requests"))
    opens, closes = F.col("passed") == 0, F.col("passed") == F.col("all")
    runs = runs.select("client", "slice", "first", "ended_at", "n_requests", opens.alias("opens"), closes.alias("closes"))

    # a slice with other rows parts the runs before it from those after it
    gaps = sliced.where(~F.col(flag)).select("client", "slice").distinct().select(
        "client", "slice", F.lit(None).cast(runs.schema["first"].dataType).alias("first"), F.lit(None).cast("timestamp").alias("ended_at"),
        F.lit(0).cast("long").alias("n_requests"), F.lit(False).alias("opens"), F.lit(False).alias("closes"))
    edges = runs.where("opens or closes").unionByName(gaps)
    along = Window.partitionBy("client").orderBy("slice", F.when(F.col("opens"), 0).when(F.col("closes"), 2).otherwise(1))
    joins = F.col("opens") & F.coalesce(F.lag("closes").over(along), F.lit(False))
    joined = edges.withColumn("new", F.when(joins, 0).otherwise(1)).withColumn("run", F.sum("new").over(along)).groupBy("client", "run").agg(
        F.min("first").alias("first"), F.max("ended_at").alias("ended_at"), F.sum("n_requests").alias("n_requests")).where("n_requests > 0")
    whole = runs.where("not opens and not closes").select("client", "first", "ended_at", "n_requests").unionByName(joined.drop("run"))
    return whole.select(F.col("first.request_id").alias("first_request_id"), "client", F.col("first.requested_at").alias("started_at"), "ended_at", "n_requests")


def high_hazard_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which all of a gateway's fire answers are in the highest hazard band."""
    fire = read_table(spark, base_dir, "forest_models").where(F.col("num_classes") == FIRE_CLASSES).select("model_name").distinct()
    answers = answered_requests(spark, base_dir).where((F.col("status") == OK) & F.col("prediction").isNotNull() & F.col("client").isNotNull())
    rows = answers.join(fire, "model_name", "left_semi").select("client", "requested_at", "request_id", (F.col("prediction") == HIGHEST_BAND).alias("high"))
    return runs_of(rows, "high")


def waiting_by_hour(waits: DataFrame) -> DataFrame:
    """How many of the spans from ``begin`` until just before ``end`` overlap, hour by hour.

    One row per UTC hour in which a span begins or ends. The running count is
    taken within each second, then over the seconds of an hour, then over the
    hours, so no task orders more than the distinct instants of one second.
    """
    def moments(column: str, begins: int) -> DataFrame:
        return waits.select(F.unix_micros(column).alias("at"), F.lit(begins).alias("begins"), F.lit(1 - begins).alias("ends"))

    change = F.sum("begins") - F.sum("ends")
    instants = moments("begin", 1).unionByName(moments("end", 0)).groupBy("at").agg(F.sum("begins").alias("begins"), F.sum("ends").alias("ends"), change.alias("change"))
    second = F.floor(F.col("at") / 1_000_000)
    running = F.sum("change").over(Window.partitionBy("second").orderBy("at"))
    seconds = instants.withColumn("second", second).withColumn("running", running).groupBy("second").agg(
        F.sum("begins").alias("begins"), F.sum("ends").alias("ends"), F.sum("change").alias("change"), F.max("running").alias("most"),
        F.max(F.when(F.col("at") % 3_600_000_000 == 0, True)).alias("opens"))

    def earlier(window) -> F.Column:
        return F.coalesce(F.sum("change").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    in_hour = seconds.withColumn("hour", F.floor(F.col("second") / 3600))
    hours = in_hour.withColumn("before", earlier(Window.partitionBy("hour").orderBy("second"))).groupBy("hour").agg(
        F.sum("begins").alias("n_begun"), F.sum("ends").alias("n_ended"), F.sum("change").alias("change"),
        # without a change at its first instant, an hour starts with those that waited before it
        F.greatest(F.max(F.col("before") + F.col("most")), F.when(F.max("opens").isNull(), 0)).alias("most"))
    counted = hours.withColumn("waiting_before", earlier(Window.orderBy("hour")))
    return counted.select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "n_begun", "n_ended", "waiting_before", (F.col("waiting_before") + F.col("most")).alias("max_waiting"))


def answer_backlog_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests that wait for their answer at once, per hour, from first arrival to first answer.

    Requests never answered, or answered before they arrived by the clocks, do not count.
    """
    arrived = read_table(spark, base_dir, "score_requests").groupBy("request_id").agg(F.min("received_at").alias("begin"))
    written = read_table(spark, base_dir, "answer_writes").groupBy("request_id").agg(F.min("written_at").alias("end"))
    waits = arrived.join(written, "request_id").where(F.col("end") > F.col("begin"))
    return waiting_by_hour(waits).withColumnsRenamed({"n_begun": "n_arrived", "n_ended": "n_answered"})
