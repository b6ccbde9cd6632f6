"""Jobs over command-line submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordinal_forest.functions import unix_day
from ordinal_forest.operators.eventlog import with_message_fields
from ordinal_forest.operators.jobargs import resolve_args
from ordinal_forest.sources.tables import read_table

#: The job that each command reports to telemetry.
JOB_OF_COMMAND = {"convertFire": "convert", "convertRisk": "convert", "loadForest": "predict", "saveForest": "train"}
#: Seconds of one user's submissions and reports that are put in order at once.
SLICE_SECONDS = 3600


def _resolved(spark: SparkSession, base_dir: str) -> DataFrame:
    return resolve_args(read_table(spark, base_dir, "job_args"))


def dispatch_job_args(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each submission's commands, in run order, and effective settings."""
    return _resolved(spark, base_dir).select(
        "submission_id", "status", "commands", "num_classes", "num_trees", "max_depth", "max_bins",
        "file_answer", "convert_fire", "convert_risk", "load_forest", "data", "save_forest", "dataset",
    )


def job_args_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submissions per day, command and outcome; a submission counts under each command."""
    r = _resolved(spark, base_dir)
    cmds = F.when((F.col("status") == "ok") & (F.size("commands") > 0), F.col("commands")).otherwise(
        F.array(F.lit(None).cast("string"))
    )
    e = r.select("user_name", "status", unix_day("submitted_at").alias("day"), F.explode(cmds).alias("command"))
    return e.groupBy("day", "command", "status").agg(
        F.count(F.lit(1)).alias("n_submissions"), F.count_distinct("user_name").alias("n_users")
    )


def job_args_settings_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effective forest settings of training submissions, and how many used a default."""
    r = _resolved(spark, base_dir).filter(
        (F.col("status") == "ok") & F.col("save_forest").isNotNull() & (F.col("save_forest") != "")
    )
    defaulted = (
        F.col("_num_classes_defaulted") | F.col("_num_trees_defaulted")
        | F.col("_max_depth_defaulted") | F.col("_max_bins_defaulted")
    )
    return r.groupBy("num_classes", "num_trees", "max_depth", "max_bins").agg(
        F.count(F.lit(1)).alias("n_submissions"), F.count_if(defaulted).alias("n_defaulted")
    )


def reports_by_submission(runs: DataFrame, reports: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Give each report to the latest run of its user and job submitted at or before it, and count.

    ``runs`` has ``user_name, job, submitted_at, submission_id`` and ``reports``
    has ``user_name, job, at, failed``. No user needs to fit one task: rows are
    put in order within slices of time, and only one row per slice then looks for
    a run in earlier slices. Returns ``submission_id, job, n_reports,
    first_report_at, failed`` for runs that have reports.
    """
    key = ["user_name", "job", "slice"]
    run = F.struct("submitted_at", "submission_id")
    both = runs.select("user_name", "job", F.col("submitted_at").alias("at"), run.alias("run"), F.lit(None).cast("boolean").alias("failed")).unionByName(
        reports.select("user_name", "job", "at", F.lit(None).cast(runs.select(run.alias("run")).schema["run"].dataType).alias("run"), "failed"))
    sliced = both.where("user_name is not null").withColumn("slice", F.floor(F.unix_seconds("at") / slice_seconds))
    # of rows at one instant, runs come before reports
    so_far = Window.partitionBy(*key).orderBy("at", F.col("run").isNull(), "run.submission_id").rowsBetween(Window.unboundedPreceding, 0)
    is_report = F.col("run").isNull()
    counted = sliced.withColumn("latest", F.last("run", ignorenulls=True).over(so_far)).groupBy(*key, "latest").agg(
        F.count_if(is_report).alias("n_reports"), F.min(F.when(is_report, F.col("at"))).alias("first_report_at"), F.max("failed").alias("failed"))
    earlier = Window.partitionBy("user_name", "job").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = counted.groupBy(*key).agg(F.max("latest").alias("closing")).withColumn("carried", F.last("closing", ignorenulls=True).over(earlier))
    owned = counted.where("n_reports > 0").join(carried.select(*key, "carried"), key).withColumn("owner", F.coalesce("latest", "carried"))
    return owned.where("owner is not null").groupBy(F.col("owner.submission_id").alias("submission_id"), "job").agg(
        F.sum("n_reports").alias("n_reports"), F.min("first_report_at").alias("first_report_at"), F.max("failed").alias("failed"))


def submission_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of each job that a submission runs: ``reported``, ``failed`` or ``unreported``."""
    jobs = F.create_map(*[F.lit(x) for pair in JOB_OF_COMMAND.items() for x in pair])
    runs = _resolved(spark, base_dir).where("status = 'ok'").select(
        "submission_id", "user_name", "submitted_at", F.explode(F.array_distinct(F.transform("commands", lambda c: jobs[c]))).alias("job"))
    sent = with_message_fields(read_table(spark, base_dir, "log_events").where("msg is not null"), keys=("job", "status"))
    reports = sent.where(F.col("kv.job").isin(sorted(set(JOB_OF_COMMAND.values())))).select(
        "user_name", F.col("kv.job").alias("job"), F.coalesce("sent_at", "received_at").alias("at"), F.coalesce(F.col("kv.status") == "failed", F.lit(False)).alias("failed"))
    found = runs.select("submission_id", "job").join(reports_by_submission(runs, reports), ["submission_id", "job"], "left")
    outcome = F.when(F.col("n_reports").isNull(), "unreported").when(F.col("failed"), "failed").otherwise("reported")
    return found.select("submission_id", "job", outcome.alias("outcome"), F.coalesce("n_reports", F.lit(0).cast("long")).alias("n_reports"), "first_report_at")
