"""Keeping the forest in use up to date: retraining with promotion, and new classes for the leaves of a saved forest."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordinal_forest.functions import band_score
from ordinal_forest.operators.forest import distinct_nodes, leaf_numbers, leaves_reached, pad_to, vote
from ordinal_forest.operators.growing import Growth, grow_forests
from ordinal_forest.operators.metrics import is_far, is_wrong
from ordinal_forest.operators.split import in_test_side
from ordinal_forest.operators.training import ForestSettings, save_grown_and_vote
from ordinal_forest.plans.scoring import DEFAULT_MODEL, given_forest, numeric_observations
from ordinal_forest.plans.training import labelled_rows
from ordinal_forest.sources.files import current_run_folder, publish_run
from ordinal_forest.sources.models import Forest, voting_copy
from ordinal_forest.sources.tables import new_output_path, new_run_folder, read_table


def fire_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Convertible fire lines as ``line_id``, ``label`` (their band) and ``features`` as wide as each line."""
    return numeric_observations(spark, base_dir, kind="fire").select("line_id", band_score("target").cast("double").alias("label"), F.col("x").alias("features"))


def forest_in_use(spark: SparkSession, base_dir: str, model: str, registry: str) -> Forest:
    """The forest last promoted in ``registry``, or the saved forest ``model`` if there is none yet."""
    path = current_run_folder(spark, registry)
    if path is None:
        return given_forest(spark, base_dir, model)
    m = RandomForestClassificationModel.load(path)
    return voting_copy(spark, path, model, m.numClasses, m.numFeatures, m.getMaxDepth(), m.getMaxBins(), m.getSeed())


def promote_retrained_forest(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL, seed: int = 42, registry: str | None = None) -> DataFrame:
    """Retrain the forest in use on its file and the uploaded fire lines; promote the new one if it errs less.

    Both forests are judged on about a fifth of the uploaded lines, on which the
    new one is not trained. Which lines these are depends on their ids and the
    seed alone, so with one seed a forest promoted earlier has not seen them
    either. Each new forest gets a folder of its own in ``registry``. Promotion
    publishes that folder in one step, after which ``forest_in_use`` returns it;
    a forest that loses is never published, and earlier forests stay as they are.
    """
    registry = registry or new_output_path(spark, "forest_registry")
    saved = read_table(spark, base_dir, "forest_models").where(F.col("model_name") == model).first()
    if saved is None:
        raise ValueError(f"no saved forest named {model!r}")
    settings = ForestSettings(saved["num_classes"], saved["num_trees"], saved["max_depth"], saved["max_bins"], seed)
    current = forest_in_use(spark, base_dir, model, registry)

    lines, file_width = labelled_rows(spark, base_dir, settings.num_classes, dataset=saved["dataset"])
    uploads = fire_uploads(spark, base_dir).withColumn("test", in_test_side("line_id", seed))
    # a few rows are far wider than the rest, so rows are kept as they came
    rows = lines.select("line_id", "label", "features", F.lit(True).alias("from_file"), F.lit(False).alias("test")).unionByName(
        uploads.withColumn("from_file", F.lit(False))).persist()
    try:
        n = rows.agg(F.count_if("from_file").alias("file"), F.count_if(~F.col("from_file")).alias("uploaded"), F.max(F.size("features")).alias("width")).first()
        width = max(int(n["width"] or 0), file_width)
        grown = grow_forests(rows.where("not test").withColumn("part", F.lit(0)), [Growth(settings)])[0]
        folder = new_run_folder(registry)
        _, new = save_grown_and_vote(spark, grown, width, folder, model)
        judged = rows.where("test").withColumn("features", pad_to("features", max(new.width, current.width)))
        judged = vote(new, vote(current, judged, "features", "current_votes", "current"), "features", "new_votes", "new")
        m = judged.agg(F.count("*").alias("n_test"), *[F.count_if(test("label", who)).alias(f"{who}_{name}")
                       for who in ("current", "new") for name, test in (("wrong", is_wrong), ("far", is_far))]).first()
    finally:
        rows.unpersist()
    promoted = m["new_wrong"] < m["current_wrong"]
    if promoted:
        publish_run(spark, registry, folder)
    return spark.createDataFrame(
        [(model, n["file"], n["uploaded"], *m, promoted)],
        "model_name string, n_file bigint, n_uploaded bigint, n_test bigint, current_wrong bigint, current_far bigint, new_wrong bigint, new_far bigint, promoted boolean")


def refit_forest_leaves(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL, out_dir: str | None = None) -> DataFrame:
    """Give each leaf of a saved forest the class most common among the fire lines that reach it.

    Leaves that no line reaches keep their class. The refitted forest is saved
    in ``out_dir`` as tables like those it came from, so every scoring job can
    read it there; the saved forest stays as it is. Rows meet the trees on the
    executors, and only counts per leaf and class are shuffled.
    """
    out_dir = out_dir or new_output_path(spark, "refitted_forests")
    nodes = distinct_nodes(read_table(spark, base_dir, "forest_nodes").where(F.col("model_name") == model))
    forest = given_forest(spark, base_dir, model)
    rows = fire_uploads(spark, base_dir).withColumn("features", pad_to("features", forest.width))
    reached = leaves_reached(forest, rows, "features").select("label", F.posexplode("leaves").alias("tree", "leaf")).groupBy("tree", "leaf", "label").count()
    trees = nodes.select("tree_id").distinct().withColumn("tree", F.row_number().over(Window.orderBy("tree_id")) - 1)
    per_class = reached.join(trees, "tree").join(leaf_numbers(nodes), ["tree_id", "leaf"]).groupBy("tree_id", F.col("stored_id").alias("node_id"), "label").agg(F.sum("count").alias("n"))
    refitted = per_class.groupBy("tree_id", "node_id").agg(F.sum("n").alias("n_rows"), F.max_by("label", F.struct("n", -F.col("label"))).alias("label"))

    joined = nodes.join(refitted, ["tree_id", "node_id"], "left")
    changed = joined.withColumn("old_class", F.col("predict.predict")).withColumn("predict", F.col("predict").withField("predict", F.coalesce("label", "predict.predict")))
    changed.select(*nodes.columns, "n_rows", "old_class").write.parquet(f"{out_dir}/forest_nodes.parquet")
    done = spark.read.parquet(f"{out_dir}/forest_nodes.parquet").where("is_leaf")
    classes = done.agg(F.max("predict.predict")).first()[0]
    models = read_table(spark, base_dir, "forest_models").where(F.col("model_name") == model)
    models.withColumn("num_classes", F.greatest("num_classes", F.lit(int(classes or 0) + 1))).write.parquet(f"{out_dir}/forest_models.parquet")
    return done.select("tree_id", "node_id", F.coalesce("n_rows", F.lit(0).cast("long")).alias("n_rows"), "old_class", F.col("predict.predict").alias("new_class"))
