"""Promotion and refitting of forests, backlogs, submission outcomes and log files read back, on rows made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ordinal_forest.operators.forest import vote
from ordinal_forest.plans import renewal
from ordinal_forest.plans.answers import waiting_by_hour
from ordinal_forest.plans.jobargs import reports_by_submission
from ordinal_forest.plans.scoring import given_forest
from ordinal_forest.plans.telemetry import log_records, scan_log_files
from ordinal_forest.sources.tables import new_output_path

MODEL = "stump"


def at(seconds):
    return dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def fire_tables(spark, small, classes):
    """A folder with one saved tree, which splits at 50 into ``classes``, and lines whose band follows their first field."""
    base = new_output_path(spark, "tables")
    nodes = spark.read.parquet(f"{small}/forest_nodes.parquet")
    rows = [(MODEL, 0, 1, False, (0.0, 0.5), (0, 50.0), 2, 3), (MODEL, 0, 2, True, (classes[0], 1.0), None, None, None), (MODEL, 0, 3, True, (classes[1], 1.0), None, None, None)]
    made = spark.createDataFrame(rows, "model_name string, tree_id int, node_id int, is_leaf boolean, predict struct<predict:double,prob:double>, "
                                       "split struct<feature:int,threshold:double>, left_node_id int, right_node_id int")

    def like(field):
        """The made column in the type of the saved tables, whose structs have more fields."""
        if field.name not in made.columns:
            return (F.lit(0.0) if field.name == "impurity" else F.lit(None)).cast(field.dataType).alias(field.name)
        if field.name in ("predict", "split"):
            parts = [(F.col(f"{field.name}.{p.name}") if p.name in made.schema[field.name].dataType.names else F.lit(None)).cast(p.dataType).alias(p.name) for p in field.dataType]
            return F.when(F.col(field.name).isNotNull(), F.struct(*parts)).alias(field.name)
        return F.col(field.name).cast(field.dataType)

    made.select(*[like(f) for f in nodes.schema]).write.parquet(f"{base}/forest_nodes.parquet")
    models = spark.read.parquet(f"{small}/forest_models.parquet").limit(1)
    models.withColumns({"model_name": F.lit(MODEL), "dataset": F.lit("train/a"), "num_classes": F.lit(6), "num_trees": F.lit(3), "max_depth": F.lit(3), "max_bins": F.lit(16)}).write.parquet(f"{base}/forest_models.parquet")
    spark.range(400).select(F.lit("train/a").alias("dataset"), F.col("id").alias("line_id"), F.col("id").cast("int").alias("line_no"),
                            F.when(F.col("id") % 100 <= 50, F.concat(F.lit("1 1:"), F.col("id") % 100)).otherwise(F.concat(F.lit("5 1:"), F.col("id") % 100)).alias("value")).write.parquet(f"{base}/libsvm_lines.parquet")
    spark.range(500).select(F.lit("fire").alias("kind"), F.lit("up.csv").alias("batch"), F.col("id").alias("line_id"), F.col("id").cast("int").alias("line_no"), F.lit(at(0)).alias("landed_at"),
                            F.concat((F.col("id") % 100).cast("string"), F.when(F.col("id") % 100 <= 50, ";7").otherwise(";93")).alias("value")).write.parquet(f"{base}/obs_lines.parquet")
    return base


def test_refitted_forest_scores_with_its_new_classes(spark, small):
    base, out = fire_tables(spark, small, (3.0, 3.0)), new_output_path(spark, "refitted")
    rows = {tuple(r) for r in renewal.refit_forest_leaves(spark, base, MODEL, out).collect()}
    assert rows == {(0, 2, 255, 3.0, 1.0), (0, 3, 245, 3.0, 5.0)}
    lines = spark.createDataFrame([([50.0],), ([51.0],)], "x array<double>")
    for folder, wanted in ((out, [1.0, 5.0]), (base, [3.0, 3.0])):
        assert [r.prediction for r in vote(given_forest(spark, folder, MODEL), lines, "x").orderBy("x").collect()] == wanted


def test_backlog_equals_a_plain_count(spark):
    rng = random.Random(5)
    spans = [(0, 3600), (3600, 3601), (3599, 3600), (7200, 20000), (7200, 7201)] + [(b := rng.randrange(0, 40000), b + rng.randrange(1, 9000)) for _ in range(150)]
    got = {r.hour.timestamp(): tuple(r)[1:] for r in waiting_by_hour(spark.createDataFrame([(at(b), at(e)) for b, e in spans], "begin timestamp, end timestamp")).collect()}
    wanted = {}
    for h in {t // 3600 for span in spans for t in span}:
        lo, hi = 3600 * h, 3600 * (h + 1)
        moments = {lo} | {t for span in spans for t in span if lo <= t < hi}
        wanted[at(lo).timestamp()] = (sum(lo <= b < hi for b, _ in spans), sum(lo <= e < hi for _, e in spans), sum(b < lo <= e for b, e in spans),
                                      max(sum(b <= t < e for b, e in spans) for t in moments))
    assert got == wanted


def test_reports_go_to_the_latest_run_across_slices(spark):
    rng = random.Random(6)
    users = ["busy"] * 8 + ["calm", None]
    runs = [(rng.choice(users), rng.choice(["train", "convert"]), rng.randrange(0, 4000, 20), i) for i in range(80)]
    reports = [(rng.choice(users), rng.choice(["train", "convert"]), rng.randrange(0, 4000, 20), rng.random() < 0.2) for _ in range(200)]
    wanted = {}
    for user, job, when, failed in reports:
        owners = [(t, i) for u, j, t, i in runs if user is not None and u == user and j == job and t <= when]
        if owners:
            n, first, bad = wanted.get((max(owners)[1], job), (0, when, False))
            wanted[max(owners)[1], job] = (n + 1, min(first, when), bad or failed)
    runs_df = spark.createDataFrame([(u, j, at(t), i) for u, j, t, i in runs], "user_name string, job string, submitted_at timestamp, submission_id long")
    reports_df = spark.createDataFrame([(u, j, at(t), f) for u, j, t, f in reports], "user_name string, job string, at timestamp, failed boolean")
    for seconds in (60, 700, 100000):
        got = {(r.submission_id, r.job): (r.n_reports, (r.first_report_at.timestamp() - at(0).timestamp()), r.failed) for r in reports_by_submission(runs_df, reports_df, seconds).collect()}
        assert got == wanted


def test_records_of_plain_log_files(spark, tmp_path):
    (tmp_path / "a_&lt;b_10.0.0.1_2026-05-02.txt").write_text("lost line\n9:05:07-> job=train\nstatus=ok\r\n\n23:00:00-> &amp;lt;\n09:00:00-> no start\n0:00:01-> \n")
    rows = log_records(scan_log_files(spark, str(tmp_path))).orderBy("record_no").collect()
    assert [(r.record_no, r.msg) for r in rows] == [(1, "job=train\nstatus=ok\r\n"), (2, "&lt;\n09:00:00-> no start"), (3, "")]
    assert {(r.user_name, r.addr) for r in rows} == {("a_<b", "10.0.0.1")}
    assert rows[0].logged_at.timestamp() == at(86400 + 9 * 3600 + 5 * 60 + 7).timestamp()
