"""Scoring with saved forests: LibSVM lines and observation lines, by majority vote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordinal_forest.functions import band_score
from ordinal_forest.operators.forest import is_tie, pad_to, vote
from ordinal_forest.operators.libsvm import dense_features
from ordinal_forest.operators.metrics import error_aggs, is_far, is_wrong
from ordinal_forest.operators.observations import OK, distinct_lines, numeric_features, parse_observations
from ordinal_forest.plans.libsvm import dealt_valid_lines
from ordinal_forest.sources.models import Forest, load_given_forests
from ordinal_forest.sources.tables import read_table

DEFAULT_MODEL = "fire_default_v1"


def given_forest(spark: SparkSession, base_dir: str, model: str) -> Forest:
    """The saved forest ``model`` as a voting model (written once per process)."""
    forests = load_given_forests(
        spark, read_table(spark, base_dir, "forest_nodes"), read_table(spark, base_dir, "forest_models"),
        [model], cache_key=base_dir,
    )
    if model not in forests:
        raise ValueError(f"no saved forest named {model!r}")
    return forests[model]


def scored_libsvm(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Valid LibSVM lines with ``votes`` and ``prediction`` from the forest."""
    f = given_forest(spark, base_dir, model)
    v = dealt_valid_lines(spark, base_dir).withColumn("x", dense_features("indices", "values", f.width))
    return vote(f, v, "x").drop("x")


def predict_libsvm_given_forest(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Majority-vote class of every valid LibSVM line."""
    return scored_libsvm(spark, base_dir, model).select("line_id", "dataset", "label", "prediction")


def evaluate_given_forest(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Exact and within-one error of a saved forest on each LibSVM file."""
    return scored_libsvm(spark, base_dir, model).groupBy("dataset").agg(*error_aggs())


def misclassified_lines_given_forest(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """LibSVM lines whose predicted class differs from the label."""
    return predict_libsvm_given_forest(spark, base_dir, model).filter(is_wrong())


def beyond_tolerance_lines_given_forest(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """LibSVM lines whose predicted class is more than one class away from the label."""
    return predict_libsvm_given_forest(spark, base_dir, model).filter(is_far())


def confusion_matrix_given_forest(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Counts of (label, predicted class) per LibSVM file."""
    return scored_libsvm(spark, base_dir, model).groupBy("dataset", "label", "prediction").agg(
        F.count(F.lit(1)).alias("n_lines")
    )


def per_class_error_given_forest(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Exact and within-one error per true class and file."""
    return (
        scored_libsvm(spark, base_dir, model)
        .groupBy("dataset", "label")
        .agg(*error_aggs(n_name="n_lines"))
        .withColumnRenamed("total_error", "error")
        .withColumnRenamed("approx_error", "far_error")
    )


def vote_counts_given_forest(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """The per-class tally of tree votes behind every line's prediction."""
    s = scored_libsvm(spark, base_dir, model)
    return s.select(
        "line_id", "votes", F.array_max("votes").alias("top_votes"), is_tie("votes").alias("is_tie"), "prediction"
    )


def vote_margin_given_forest(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """How decisively the forest chose each line's class.

    One row per valid LibSVM line: the winning class's votes, the runner-up's
    votes, and margin = (top - runner-up) / trees that voted; lines with a
    small margin are the ones the forest is unsure about.
    """
    s = scored_libsvm(spark, base_dir, model)
    ranked = F.sort_array("votes", asc=False)
    voted = F.aggregate("votes", F.lit(0), lambda a, v: a + v) > 0
    return s.select(
        "line_id", "dataset", "prediction",
        F.when(voted, F.element_at(ranked, 1)).alias("top_votes"),
        F.coalesce(F.try_element_at(ranked, F.lit(2)), F.lit(0)).alias("runner_up_votes"),
        F.try_divide(
            (F.element_at(ranked, 1) - F.coalesce(F.try_element_at(ranked, F.lit(2)), F.lit(0))).cast("double"),
            F.aggregate("votes", F.lit(0), lambda a, v: a + v).cast("double"),
        ).alias("margin"),
    )


def tie_rate_by_dataset(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Share of lines per file whose vote is tied between classes."""
    s = scored_libsvm(spark, base_dir, model)
    return s.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(is_tie("votes")).alias("n_ties")
    ).withColumn("tie_share", F.col("n_ties") / F.col("n_lines"))


def model_disagreement(
    spark: SparkSession, base_dir: str, model_a: str = DEFAULT_MODEL, model_b: str = "fire_launch_v2"
) -> DataFrame:
    """How often two saved forests' majority votes differ on the same lines, per file."""
    fa, fb = given_forest(spark, base_dir, model_a), given_forest(spark, base_dir, model_b)
    width = max(fa.width, fb.width)
    v = dealt_valid_lines(spark, base_dir).withColumn("x", dense_features("indices", "values", width))
    s = vote(fa, v, "x", votes="votes_a", prediction="pred_a")
    s = vote(fb, s, "x", votes="votes_b", prediction="pred_b")
    return s.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("pred_a") != F.col("pred_b")).alias("n_differ"),
        F.count_if(F.abs(F.col("pred_a") - F.col("pred_b")) > 1).alias("n_differ_far"),
    ).withColumn("differ_share", F.col("n_differ") / F.col("n_lines"))


def numeric_observations(spark: SparkSession, base_dir: str, kind: str | None = None) -> DataFrame:
    """Distinct ok observation lines whose features are all numbers, as ``x``."""
    obs = read_table(spark, base_dir, "obs_lines")
    if kind is not None:
        obs = obs.filter(F.col("kind") == kind)
    p = parse_observations(distinct_lines(obs))
    all_num, values = numeric_features()
    return p.filter((F.col("status") == OK) & all_num).withColumn("x", values)


def classify_observation_lines(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Hazard class of every convertible observation line by a saved forest."""
    f = given_forest(spark, base_dir, model)
    p = numeric_observations(spark, base_dir).withColumn("x", pad_to("x", f.width))
    return vote(f, p, "x").select(
        "line_id", "batch", "kind", F.col("n_features").cast("int").alias("n_features"), "prediction"
    )


def evaluate_forest_on_uploads(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Exact and within-one error of a saved forest on each fire file's own bands."""
    f = given_forest(spark, base_dir, model)
    p = (
        numeric_observations(spark, base_dir, kind="fire")
        .withColumn("x", pad_to("x", f.width))
        .withColumn("label", band_score("target").cast("double"))
    )
    return vote(f, p, "x").groupBy("batch").agg(*error_aggs(n_name="n_lines"))
