"""Jobs over saved forests: structure summaries, checks, layout export, leaf rules.

The node table is fixed (it does not grow with the data); these are small
aggregations and joins on it. A node's depth is floor(log2(node_id)) in the
heap numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordinal_forest.operators.forest import distinct_nodes, heap_depth, heap_to_preorder, scoring_nodes
from ordinal_forest.plans.common import materialize, share_within
from ordinal_forest.sources.models import write_forest
from ordinal_forest.sources.tables import new_output_path, read_table


def _nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_nodes(read_table(spark, base_dir, "forest_nodes")).withColumn("depth", heap_depth("node_id"))


def forest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per catalogued forest: trees, nodes, leaves, depth, width and classes used."""
    models = read_table(spark, base_dir, "forest_models").select("model_name", "num_trees", "max_depth")
    stats = _nodes(spark, base_dir).groupBy("model_name").agg(
        F.count_distinct("tree_id").alias("n_trees_found"),
        F.count(F.lit(1)).alias("n_nodes"),
        F.count_if("is_leaf").alias("n_leaves"),
        F.max("depth").alias("depth_found"),
        (F.max("split.feature") + 1).alias("width"),
        F.count_distinct(F.when(F.col("is_leaf"), F.col("predict.predict"))).alias("n_classes_used"),
    )
    return models.join(stats, "model_name", "left").select(
        "model_name", "num_trees", "max_depth",
        F.coalesce("n_trees_found", F.lit(0)).alias("n_trees_found"),
        F.coalesce("n_nodes", F.lit(0)).alias("n_nodes"),
        F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"),
        F.col("depth_found").cast("int"),
        F.col("width").cast("int"),
        F.coalesce("n_classes_used", F.lit(0)).alias("n_classes_used"),
    )


def forest_tree_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, depth and distinct split features of every tree."""
    return _nodes(spark, base_dir).groupBy("model_name", "tree_id").agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.count_if("is_leaf").alias("n_leaves"),
        F.max("depth").cast("int").alias("depth"),
        F.count_distinct(F.when(~F.col("is_leaf"), F.col("split.feature"))).alias("n_features_used"),
    )


def forest_feature_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per forest and feature: splits, trees, summed gain and threshold range."""
    internal = _nodes(spark, base_dir).filter(~F.col("is_leaf"))
    return internal.groupBy("model_name", F.col("split.feature").alias("feature")).agg(
        F.count(F.lit(1)).alias("n_splits"),
        F.count_distinct("tree_id").alias("n_trees"),
        F.sum("info_gain").alias("total_gain"),
        F.min("split.threshold").alias("min_threshold"),
        F.max("split.threshold").alias("max_threshold"),
    )


def forest_leaf_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the leaves of each forest spread over classes."""
    leaves = _nodes(spark, base_dir).filter(F.col("is_leaf"))
    counts = leaves.groupBy("model_name", F.col("predict.predict").alias("class")).agg(
        F.count(F.lit(1)).alias("n_leaves")
    )
    return counts.select("model_name", "class", "n_leaves", share_within("n_leaves", "model_name").alias("share"))


def validate_forest_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Structural faults of every catalogued forest; ok when none are found."""
    models = read_table(spark, base_dir, "forest_models").select(
        "model_name", "num_classes", "num_trees", "max_depth"
    )
    n = _nodes(spark, base_dir).join(models, "model_name")
    key = ["model_name", "tree_id"]
    present = n.select(*key, "node_id", "is_leaf")
    internal_ids = present.filter(~F.col("is_leaf")).select(*key, F.col("node_id").alias("parent"))
    all_ids = present.select(*key, F.col("node_id").alias("child"))
    # children present in the same tree
    lc = all_ids.select(*key, F.col("child").alias("left_node_id"), F.lit(True).alias("has_left"))
    rc = all_ids.select(*key, F.col("child").alias("right_node_id"), F.lit(True).alias("has_right"))
    j = (
        n.join(lc, [*key, "left_node_id"], "left")
        .join(rc, [*key, "right_node_id"], "left")
        .withColumn("parent", F.floor(F.col("node_id") / 2).cast("int"))
        .join(internal_ids.withColumn("parent_ok", F.lit(True)), [*key, "parent"], "left")
    )
    internal = ~F.col("is_leaf")
    bad_children = internal & (
        F.col("left_node_id").isNull() | F.col("right_node_id").isNull()
        | (F.col("left_node_id") != 2 * F.col("node_id"))
        | (F.col("right_node_id") != 2 * F.col("node_id") + 1)
        | F.col("has_left").isNull() | F.col("has_right").isNull()
    )
    orphan = (F.col("node_id") != 1) & F.col("parent_ok").isNull()
    bad_leaf = F.col("is_leaf") & (
        F.col("split").isNotNull() | F.col("left_node_id").isNotNull() | F.col("right_node_id").isNotNull()
    )
    p = F.col("predict.predict")
    bad_class = p.isNull() | (p != F.floor(p)) | (p < 0) | (p >= F.col("num_classes"))
    too_deep = F.col("depth") > F.col("max_depth")
    counts = j.groupBy("model_name").agg(
        F.count_if(bad_children).alias("bad_children"),
        F.count_if(orphan).alias("orphans"),
        F.count_if(bad_leaf).alias("bad_leaves"),
        F.count_if(bad_class).alias("bad_classes"),
        F.count_if(too_deep).alias("too_deep"),
    )
    trees = n.groupBy("model_name", "tree_id").agg(F.max(F.col("node_id") == 1).alias("has_root"))
    extra = trees.join(models, "model_name").groupBy("model_name").agg(
        F.count_if((F.col("tree_id") < 0) | (F.col("tree_id") >= F.col("num_trees"))).alias("extra_trees"),
        F.count_if((F.col("tree_id") >= 0) & (F.col("tree_id") < F.col("num_trees")) & F.col("has_root")).alias(
            "roots_found"
        ),
    )
    out = models.join(counts, "model_name", "left").join(extra, "model_name", "left")
    cols = ["bad_children", "orphans", "bad_leaves", "bad_classes", "too_deep"]
    res = out.select(
        "model_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols],
        (F.col("num_trees") - F.coalesce(F.col("roots_found"), F.lit(0))).cast("bigint").alias("missing_roots"),
        F.coalesce(F.col("extra_trees"), F.lit(0)).cast("bigint").alias("extra_trees"),
    )
    all_cols = cols + ["missing_roots", "extra_trees"]
    ok = None
    for c in all_cols:
        ok = (F.col(c) == 0) if ok is None else ok & (F.col(c) == 0)
    return res.withColumn("ok", ok)


def export_forest_ml_layout(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Nodes renumbered in pre-order, as the DataFrame model format stores them.

    Every forest is also written as a ``pyspark.ml`` model folder under
    ``out_path`` (one sub-folder per forest, in model-name order), readable by
    ``RandomForestClassificationModel.load`` and scoring by majority vote. The
    written models hold the walkable part of each tree (see
    ``scoring_nodes``), so a damaged forest still loads.
    """
    layout = heap_to_preorder(read_table(spark, base_dir, "forest_nodes"))
    done = materialize(spark, layout, "forest_layout")
    root = out_path or new_output_path(spark, "forest_models_ml")
    models = read_table(spark, base_dir, "forest_models")
    facts = done.groupBy("model_name").agg(
        F.max("feature_index").alias("max_feature"),
        F.max(F.when(F.col("left_child") < 0, F.col("prediction"))).alias("max_class"),
    ).join(models.select("model_name", "num_classes", "max_depth", "max_bins", "seed"), "model_name", "left")
    nodes = read_table(spark, base_dir, "forest_nodes")
    usable = scoring_nodes(nodes).persist()
    walkable = materialize(spark, heap_to_preorder(usable).join(
        usable.select("model_name", "tree_id", "node_id", "votes"), ["model_name", "tree_id", "node_id"]
    ), "forest_walkable_layout")
    usable.unpersist()
    for i, r in enumerate(facts.orderBy("model_name").collect()):
        k = r["num_classes"] if r["num_classes"] is not None else int(r["max_class"] or 0) + 1
        write_forest(
            spark, walkable.filter(F.col("model_name") == r["model_name"]), f"{root}/{i}",
            num_classes=int(k), num_features=max(int(r["max_feature"] or 0) + 1, 1),
            max_depth=int(r["max_depth"] or 30), max_bins=int(r["max_bins"] or 32), seed=int(r["seed"] or 0),
        )
    return done.select(
        "model_name", "tree_id", "id", "prediction", "impurity", "left_child", "right_child",
        "feature_index", "threshold",
    )


def leaf_paths(nodes: DataFrame) -> DataFrame:
    """Every leaf with the threshold tests on its path from the root.

    Each leaf is exploded into its ancestors (at most the tree depth), joined
    to their splits and regrouped per leaf, root first.
    """
    n = distinct_nodes(nodes).withColumn("depth", heap_depth("node_id"))
    leaves = n.filter(F.col("is_leaf")).select(
        "model_name", "tree_id", "node_id", F.col("predict.predict").alias("prediction"), "depth"
    )
    steps = leaves.filter(F.col("depth") >= 1).select(
        "model_name", "tree_id", F.col("node_id").alias("leaf"),
        F.explode(F.sequence(F.lit(1), F.col("depth"))).alias("k"), F.col("node_id").alias("nid"),
    ).select(
        "model_name", "tree_id", "leaf", "k",
        F.expr("shiftright(nid, k)").alias("anc"), F.expr("shiftright(nid, k - 1)").alias("child"),
    )
    splits = n.filter(~F.col("is_leaf")).select(
        "model_name", "tree_id", F.col("node_id").alias("anc"), "left_node_id",
        F.col("split.feature").alias("feature"), F.col("split.threshold").alias("threshold"),
    )
    conds = (
        steps.join(splits, ["model_name", "tree_id", "anc"])
        .groupBy("model_name", "tree_id", "leaf")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        (-F.col("k")).alias("o"),
                        F.col("feature").cast("int").alias("feature"),
                        F.coalesce(F.col("child") == F.col("left_node_id"), F.lit(False)).alias("le"),
                        F.col("threshold").cast("double").alias("threshold"),
                    )
                )
            ).alias("c")
        )
        .select(
            "model_name", "tree_id", F.col("leaf").alias("node_id"),
            F.transform("c", lambda s: F.struct(s["feature"].alias("feature"), s["le"].alias("le"),
                                                s["threshold"].alias("threshold"))).alias("conditions"),
        )
    )
    empty = F.array().cast("array<struct<feature:int,le:boolean,threshold:double>>")
    return leaves.join(conds, ["model_name", "tree_id", "node_id"], "left").select(
        "model_name", "tree_id", "node_id", "prediction",
        F.coalesce(F.col("conditions"), empty).alias("conditions"),
    ).withColumn("depth", F.size("conditions").cast("int"))


def forest_leaf_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every leaf explained as the chain of threshold tests leading to it."""
    return leaf_paths(read_table(spark, base_dir, "forest_nodes")).select(
        "model_name", "tree_id", "node_id", "prediction", "depth", "conditions"
    )
