"""Jobs over scoring requests: parsing, statuses, answers and request reports.

Requests are first reduced to one row per ``request_id`` (an even shuffle);
every later aggregate works on that. Answers come from the saved forests by
majority vote: the requests of each forest are scored by that forest only,
and the branches share one deduplicating exchange.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.ml.functions import array_to_vector, vector_to_array

from ordinal_forest.functions import unix_day
from ordinal_forest.functions.time import seconds_between
from ordinal_forest.operators.forest import heap_to_preorder, pad_to, scoring_nodes, vote
from ordinal_forest.operators.requests import OK, distinct_requests, parse_request_data, request_status
from ordinal_forest.plans.common import materialize, share_within
from ordinal_forest.plans.forests import leaf_paths
from ordinal_forest.sources.models import load_given_forests
from ordinal_forest.sources.tables import new_output_path, read_table


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_requests(read_table(spark, base_dir, "score_requests"))


def model_widths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogued forests with their width: largest split feature plus one."""
    models = read_table(spark, base_dir, "forest_models").select("model_name").distinct()
    widths = read_table(spark, base_dir, "forest_nodes").groupBy("model_name").agg(
        (F.max("split.feature") + 1).cast("int").alias("width")
    )
    return models.join(widths, "model_name", "left").withColumn("known", F.lit(True))


def request_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per request with parsed values, the model width and the status."""
    r = parse_request_data(_requests(spark, base_dir))
    j = r.join(model_widths(spark, base_dir), "model_name", "left")
    known = F.coalesce(F.col("known"), F.lit(False))
    return j.withColumn("status", request_status(known, F.col("parsed"), F.col("n_values"), F.col("width")))


def statuses_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request statuses computed once and written in one partition (``shelf``) per forest, and one for all refused requests.

    Scoring runs one branch per forest; reading this table, each branch scans
    only its own model's partition instead of re-reading and re-parsing every
    request. Rows are gathered by partition before writing, large ones over
    several tasks, so unknown names and many tasks add no files.
    """
    path = new_output_path(spark, "request_status")
    statuses = request_statuses(spark, base_dir).withColumn("shelf", F.when(F.col("status") == OK, shelf_of(F.col("model_name"))).otherwise(F.lit("refused")))
    statuses.hint("rebalance", "shelf").write.partitionBy("shelf").parquet(path)
    return spark.read.schema(statuses.schema).parquet(path)


def shelf_of(name: F.Column) -> F.Column:
    """Partition of a model's requests; the prefix keeps empty names apart from null ones."""
    return F.concat(F.lit("model "), name)


def answered_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request with its status and, for ok ones, the forest's majority vote."""
    st = statuses_by_model(spark, base_dir)
    names = [r["model_name"] for r in read_table(spark, base_dir, "forest_models").select("model_name").collect()]
    forests = load_given_forests(
        spark, read_table(spark, base_dir, "forest_nodes"), read_table(spark, base_dir, "forest_models"),
        names, cache_key=base_dir,
    )
    ok = F.col("status") == OK
    cols = [c for c in st.columns if c != "shelf"]
    branches = [st.filter(F.col("shelf") == "refused").select(*cols, F.lit(None).cast("double").alias("prediction"))]
    for name, f in sorted(forests.items()):
        part = st.filter(ok & (F.col("shelf") == shelf_of(F.lit(name)))).withColumn("_x", pad_to("values", f.width))
        branches.append(vote(f, part, "_x", votes="_votes").select(*cols, "prediction"))
    unscored = st.filter(ok & ~F.col("model_name").isin(list(forests))) if forests else st.filter(ok)
    branches.append(unscored.select(*cols, F.lit(None).cast("double").alias("prediction")))
    return reduce(DataFrame.unionByName, branches)


def score_request_table(spark: SparkSession, base_dir: str, answers_path: str | None = None) -> DataFrame:
    """Answer every request once; answers are appended, keyed by request id, to an answers table."""
    done = materialize(
        spark, answered_requests(spark, base_dir).select("request_id", "model_name", "client", "status", "prediction"),
        "answers_run",
    )
    done.write.mode("append").parquet(answers_path or new_output_path(spark, "answers"))
    return done.select("request_id", "model_name", "status", "prediction")


def export_answer_lines(spark: SparkSession, base_dir: str, text_path: str | None = None) -> DataFrame:
    """Answered requests as plain answer lines (``3.0``), appended to a text output."""
    a = answered_requests(spark, base_dir).filter(F.col("status") == OK)
    lines = a.select("request_id", "client", F.format_string("%.1f", F.col("prediction")).alias("line"))
    done = materialize(spark, lines, "answer_lines")
    done.select("line").write.mode("append").text(text_path or new_output_path(spark, "answer_text"))
    return done


def parse_score_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request parsed into numbers and checked against its forest's width."""
    return request_statuses(spark, base_dir).select(
        "request_id", "model_name", "values", "n_values", "width", "status"
    )


def request_status_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and received rows per day of first arrival, model and status."""
    st = request_statuses(spark, base_dir)
    return st.groupBy(unix_day("first_received_at").alias("day"), "model_name", "status").agg(
        F.count(F.lit(1)).alias("n_requests"), F.sum("n_rows").alias("n_rows")
    )


def prediction_distribution_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted classes per day and model over answered requests."""
    a = answered_requests(spark, base_dir).filter(F.col("status") == OK)
    c = a.groupBy(unix_day("first_received_at").alias("day"), "model_name", "prediction").agg(
        F.count(F.lit(1)).alias("n_requests")
    )
    return c.select("day", "model_name", "prediction", "n_requests",
                    share_within("n_requests", "day", "model_name").alias("share"))


def top_clients_by_model(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k clients with most distinct requests per model, ties by client name."""
    r = _requests(spark, base_dir).filter(F.col("client").isNotNull())
    c = r.groupBy("model_name", "client").agg(F.count(F.lit(1)).alias("n_requests"))
    w = Window.partitionBy("model_name").orderBy(F.col("n_requests").desc(), F.col("client").asc())
    return c.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def request_retry_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests received more than once and how long their retries kept coming."""
    return distinct_requests(read_table(spark, base_dir, "score_requests"), arrivals=True).filter(F.col("n_rows") >= 2).select(
        "request_id", "model_name", "n_rows", (F.col("n_arrivals") - 1).alias("n_retries"),
        "first_received_at", "last_received_at",
    )


def late_requests(spark: SparkSession, base_dir: str, lag_seconds: int = 3600) -> DataFrame:
    """Requests whose first arrival came more than ``lag_seconds`` after they were made."""
    r = _requests(spark, base_dir)
    micros = F.unix_micros("first_received_at") - F.unix_micros("requested_at")
    return r.filter(micros > F.lit(lag_seconds * 1_000_000)).select(
        "request_id", "model_name", "requested_at", "first_received_at",
        seconds_between("first_received_at", "requested_at").alias("lag_seconds"),
    )


def request_feature_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Range and mean of every input position over parsed requests, per model."""
    r = parse_request_data(_requests(spark, base_dir)).filter(F.col("parsed"))
    e = r.select("model_name", F.posexplode("values").alias("position", "v"))
    return e.groupBy("model_name", F.col("position").cast("int").alias("position")).agg(
        F.count(F.lit(1)).alias("n_values"), F.min("v").alias("min_value"),
        F.max("v").alias("max_value"), F.avg("v").alias("mean_value"),
    )


def answers_per_client_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answered and refused requests per day of first arrival and client."""
    st = request_statuses(spark, base_dir)
    return st.groupBy(unix_day("first_received_at").alias("day"), "client").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("status") == OK).alias("n_answered"),
        F.count_if(F.col("status") != OK).alias("n_refused"),
    )


def requests_vs_forest_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each forest's split tests that answered requests pass on the left.

    Spark ML reports the leaf each tree reaches (``leafCol``); rows are counted
    per (tree, leaf) with partial aggregation, then joined to the leaf paths,
    so the per-row work is one traversal and no path is materialised per row.
    """

    st = statuses_by_model(spark, base_dir).filter(F.col("status") == OK)
    nodes = read_table(spark, base_dir, "forest_nodes")
    names = [r["model_name"] for r in read_table(spark, base_dir, "forest_models").select("model_name").collect()]
    forests = load_given_forests(spark, nodes, read_table(spark, base_dir, "forest_models"), names,
                                 cache_key=base_dir)
    hits = []
    for name, f in sorted(forests.items()):
        part_rows = st.filter(F.col("shelf") == shelf_of(F.lit(name))).select(
            array_to_vector(pad_to("values", f.width)).alias("_v")
        )
        for model, offset in zip(f.parts, f.tree_offsets):
            m = model.copy()
            m.setFeaturesCol("_v").setLeafCol("_leaves").setRawPredictionCol("").setProbabilityCol("")
            m.setPredictionCol("")
            leaves = m.transform(part_rows).select(
                F.posexplode(vector_to_array("_leaves")).alias("tree_pos", "leaf_index")
            )
            hits.append(
                leaves.groupBy((F.col("tree_pos") + offset).alias("tree_pos"),
                               F.col("leaf_index").cast("int").alias("leaf_index"))
                .agg(F.count(F.lit(1)).alias("n"))
                .withColumn("model_name", F.lit(name))
            )
    if not hits:
        schema = "model_name string, feature int, n_tests bigint, n_left bigint, left_share double"
        return spark.createDataFrame([], schema)
    counts = reduce(DataFrame.unionByName, hits)
    # leaf index = position of the leaf among its tree's leaves in pre-order;
    # tree position = rank of the tree id within the forest
    usable = scoring_nodes(nodes.filter(F.col("model_name").isin(list(forests)))).persist()
    lay = heap_to_preorder(usable)
    tree_pos = lay.select("model_name", "tree_id").distinct().withColumn(
        "tree_pos", F.dense_rank().over(Window.partitionBy("model_name").orderBy("tree_id")) - 1
    )
    leaf_idx = lay.filter(F.col("left_child") < 0).withColumn(
        "leaf_index", F.row_number().over(Window.partitionBy("model_name", "tree_id").orderBy("id")) - 1
    ).select("model_name", "tree_id", "node_id", "leaf_index")
    paths = leaf_paths(usable).select(
        "model_name", "tree_id", "node_id", "conditions"
    )
    keyed = paths.join(leaf_idx, ["model_name", "tree_id", "node_id"]).join(tree_pos, ["model_name", "tree_id"])
    tests = counts.join(keyed, ["model_name", "tree_pos", "leaf_index"]).select(
        "model_name", "n", F.explode("conditions").alias("c")
    )
    return tests.groupBy("model_name", F.col("c.feature").alias("feature")).agg(
        F.sum("n").alias("n_tests"), F.sum(F.when(F.col("c.le"), F.col("n")).otherwise(0)).alias("n_left")
    ).withColumn("left_share", F.col("n_left") / F.col("n_tests"))
