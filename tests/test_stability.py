"""What must not change with the machine, the place of a file or an earlier run."""

import subprocess
import sys
import textwrap

from pyspark.sql import functions as F

from ordinal_forest.operators.forest import pad_to, vote
from ordinal_forest.plans import observations
from ordinal_forest.sources.models import load_given_forests
from ordinal_forest.sources.tables import read_table


def test_same_forest_on_any_number_of_cores(small):
    code = textwrap.dedent("""
        import sys, tempfile
        from pyspark.sql import SparkSession
        from ordinal_forest.plans import training
        spark = SparkSession.builder.master(sys.argv[1]).config("spark.ui.enabled", "false").getOrCreate()
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        print("METRICS", training.train_evaluate_forest(spark, sys.argv[2]).first())
    """)
    out = [subprocess.run([sys.executable, "-c", code, f"local[{n}]", small], capture_output=True, text=True).stdout.split("METRICS")[1] for n in (2, 4)]
    assert out[0] == out[1]


def test_changed_nodes_change_predictions(spark, small):
    nodes, models = read_table(spark, small, "forest_nodes"), read_table(spark, small, "forest_models")
    name = "fire_default_v1"
    ones = nodes.withColumn("predict", F.when(F.col("is_leaf"), F.struct(F.lit(1.0).alias("predict"), F.lit(1.0).alias("prob"))).otherwise(F.col("predict")))
    found = []
    for table in (nodes, ones):
        forest = load_given_forests(spark, table, models, [name], cache_key="same place")[name]
        rows = spark.range(40).select(F.array(*[F.rand(k) * 100 for k in range(forest.width)]).alias("x")).withColumn("x", pad_to("x", forest.width))
        found.append({r.prediction for r in vote(forest, rows, "x").collect()})
    assert found[1] == {1.0} and found[0] != found[1]


def test_loading_a_forest_takes_few_tasks(spark, small):
    """Node tables are small, so a session with many shuffle partitions must not make many tasks of them."""
    before, tracker = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext.statusTracker()
    spark.conf.set("spark.sql.shuffle.partitions", "150")
    spark.sparkContext.setJobGroup("load one forest", "load one forest")
    try:
        load_given_forests(spark, read_table(spark, small, "forest_nodes"), None, ["fire_default_v1"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup("load one forest")]
    stages = [tracker.getStageInfo(s) for job in jobs if job for s in job.stageIds]
    assert stages and max(s.numTasks for s in stages if s) < 150


def test_lines_of_a_large_file_are_not_brought_together_to_judge_it(spark):
    """Even with more files than Spark would broadcast by itself, no join deals lines by their file."""
    lines = spark.createDataFrame([("a", 1, "ok"), ("b", 1, "bad_target"), ("a", 2, "ok")], "batch string, line_no int, status string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        accepted, _ = observations.judged_batches(lines)
        plan = accepted._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
        assert sorted(r["line_no"] for r in accepted.collect()) == [1, 2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
