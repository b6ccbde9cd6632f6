"""Forest model folders: writing a node table in the ``pyspark.ml`` layout.

A ``RandomForestClassificationModel`` folder holds ``metadata`` (one JSON
line), ``treesMetadata`` (tree id, JSON, weight) and ``data`` (tree id and a
node struct, nodes numbered in pre-order from 0). Every file is written by a
Spark job, so a forest of any size is written by executors.

``write_forest`` stores, at every node, a class-count vector with a single 1
at the node's predicted class. Spark ML adds up each tree's normalised counts
to form ``rawPrediction``, so with one-hot counts that vector is the tally of
tree votes and its first maximum is the majority vote with ties going to the
smallest class.
"""

from __future__ import annotations

import json
import threading
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordinal_forest.operators.forest import heap_to_preorder, ml_nodes_to_layout, scoring_nodes
from ordinal_forest.sources.tables import new_output_path

# Parameter defaults recorded by pyspark.ml 4.x in a saved random forest.
_FOREST_DEFAULTS = {
    "bootstrap": True, "cacheNodeIds": False, "checkpointInterval": 10,
    "featureSubsetStrategy": "auto", "featuresCol": "features", "impurity": "gini",
    "labelCol": "label", "leafCol": "", "maxBins": 32, "maxDepth": 5, "maxMemoryInMB": 256,
    "minInfoGain": 0.0, "minInstancesPerNode": 1, "minWeightFractionPerNode": 0.0,
    "numTrees": 20, "predictionCol": "prediction", "probabilityCol": "probability",
    "rawPredictionCol": "rawPrediction", "seed": 0, "subsamplingRate": 1.0,
}
_TREE_DEFAULTS = {k: v for k, v in _FOREST_DEFAULTS.items()
                  if k not in ("bootstrap", "featureSubsetStrategy", "numTrees", "subsamplingRate")}

# Class counts (nodes times classes, 8 bytes each) in one scoring model. Spark ML
# ships a whole model to every executor, so every forest is cut into groups of
# whole trees within this bound, whose vote tallies are added.
MODEL_COUNTS = 16_000_000


def _metadata(spark: SparkSession, cls: str, uid: str, params: dict, defaults: dict, extra: dict) -> str:
    meta = {
        "class": cls,
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": uid,
        "paramMap": params,
        "defaultParamMap": defaults,
    }
    meta.update(extra)
    return json.dumps(meta, separators=(",", ":"))


def write_forest(
    spark: SparkSession,
    layout: DataFrame,
    path: str,
    *,
    num_classes: int,
    num_features: int,
    max_depth: int,
    max_bins: int = 32,
    seed: int = 0,
    num_trees: int | None = None,
) -> None:
    """Write one forest's pre-order node table as a voting ``pyspark.ml`` model.

    ``layout`` has ``tree_id, id, prediction, impurity, left_child,
    right_child, feature_index, threshold, gain`` and optionally ``votes``
    (false for a leaf that casts no vote). Leaves vote for their class when it
    is a whole number in [0, num_classes). With ``counts``, the training rows of
    each class at a node, these are stored instead of votes, as Spark ML does for
    a forest it has fitted. An existing path is an error.
    """
    trees = layout.select("tree_id").distinct()
    num_trees = trees.count() if num_trees is None else num_trees
    K = int(num_classes)
    voting = F.col("votes") if "votes" in layout.columns else F.lit(True)
    one_hot = F.transform(
        F.sequence(F.lit(0), F.lit(K - 1)),
        lambda c: F.when(voting & (c.cast("double") == F.col("prediction")), F.lit(1.0)).otherwise(F.lit(0.0)),
    )
    counts = F.col("counts") if "counts" in layout.columns else one_hot
    layout.select(*_node_columns(counts)).write.mode("errorifexists").parquet(f"{path}/data")
    settings = {"maxBins": int(max_bins), "maxDepth": int(max_depth), "seed": int(seed)}
    meta = _forest_metadata(spark, settings, int(num_trees), int(num_features), K)
    spark.createDataFrame([(meta,)], "value string").coalesce(1).write.mode("errorifexists").text(
        f"{path}/metadata"
    )
    trees.select(*_tree_columns(spark, settings)).write.mode("errorifexists").parquet(f"{path}/treesMetadata")


def _node_columns(counts: Column) -> list[Column]:
    """The columns of a model's ``data`` folder, from a pre-order node table."""
    leaf = F.col("left_child") < 0
    return [
        F.col("tree_id").cast("int").alias("treeID"),
        F.struct(
            F.col("id").cast("int").alias("id"),
            F.col("prediction").cast("double").alias("prediction"),
            F.coalesce(F.col("impurity"), F.lit(0.0)).cast("double").alias("impurity"),
            counts.alias("impurityStats"),
            F.lit(1).cast("long").alias("rawCount"),
            F.when(leaf, F.lit(-1.0)).otherwise(F.coalesce(F.col("gain"), F.lit(0.0))).cast("double").alias("gain"),
            F.col("left_child").cast("int").alias("leftChild"),
            F.col("right_child").cast("int").alias("rightChild"),
            F.struct(
                F.when(leaf, F.lit(-1)).otherwise(F.col("feature_index")).cast("int").alias("featureIndex"),
                F.when(leaf, F.array().cast("array<double>"))
                .otherwise(F.array(F.col("threshold").cast("double")))
                .alias("leftCategoriesOrThreshold"),
                F.lit(-1).alias("numCategories"),
            ).alias("split"),
        ).alias("nodeData"),
    ]


def _forest_metadata(spark: SparkSession, settings: dict, num_trees: int, num_features: int | str, num_classes: int | str) -> str:
    return _metadata(
        spark, "org.apache.spark.ml.classification.RandomForestClassificationModel", "RandomForestClassifier_vote",
        {"featureSubsetStrategy": "all", "impurity": "gini", "numTrees": num_trees} | settings, _FOREST_DEFAULTS,
        {"numFeatures": num_features, "numClasses": num_classes, "numTrees": num_trees},
    )


def _tree_columns(spark: SparkSession, settings: dict) -> list[Column]:
    """The columns of a model's ``treesMetadata`` folder, from the ids of its trees."""
    meta = _metadata(spark, "org.apache.spark.ml.classification.DecisionTreeClassificationModel", "dtc_vote",
                     {"impurity": "gini"} | settings, _TREE_DEFAULTS, {})
    return [F.col("tree_id").cast("int").alias("_1"), F.lit(meta).alias("_2"), F.lit(1.0).alias("_3")]


def write_forests(spark: SparkSession, forests: DataFrame, path: str, *, num_trees: int, max_depth: int, max_bins: int, seed: int) -> None:
    """Write many forests in three jobs, each as a ``pyspark.ml`` model in the folder ``{path}/{name}``.

    ``forests`` has one row per forest: ``name``, ``num_classes``, ``num_features``
    and ``nodes``, an array of the rows that ``write_forest`` takes, with ``counts``.
    Tasks write the parts of all models side by side; then each part is moved to its model.
    """
    settings = {"maxBins": max_bins, "maxDepth": max_depth, "seed": seed}
    meta = F.lit(_forest_metadata(spark, settings, num_trees, "<features>", "<classes>"))
    for mark, column in (('"<features>"', "num_features"), ('"<classes>"', "num_classes")):
        meta = F.replace(meta, F.lit(mark), F.col(column).cast("string"))
    tree = F.explode(F.sequence(F.lit(0), F.lit(num_trees - 1))).alias("tree_id")
    parts = {
        "data": forests.select("name", F.inline("nodes")).select("name", *_node_columns(F.col("counts"))),
        "metadata": forests.select("name", meta.alias("value")),
        "treesMetadata": forests.select("name", tree).select("name", *_tree_columns(spark, settings)),
    }
    hadoop = spark._jvm.org.apache.hadoop.fs
    for part, rows in parts.items():
        written = f"{path}/_parts/{part}"
        writer = rows.write.mode("errorifexists").partitionBy("name")
        writer.text(written) if part == "metadata" else writer.parquet(written)
        files = hadoop.Path(written).getFileSystem(spark._jsc.hadoopConfiguration())

        def move(found) -> None:
            model = hadoop.Path(path, found.getName().split("=", 1)[1])
            files.mkdirs(model)
            if not files.rename(found, hadoop.Path(model, part)):
                raise OSError(f"could not move {found} to {model}")

        with ThreadPoolExecutor(8) as pool:
            list(pool.map(move, [f.getPath() for f in files.listStatus(hadoop.Path(written)) if f.isDirectory()]))


class Forest:
    """A loaded voting forest: one or more Spark ML models over groups of its trees.

    ``parts`` are voting models whose tallies add up to the forest's tally;
    ``tree_offsets`` gives the position of each part's first tree in the forest.
    """

    def __init__(self, name: str, parts, num_classes: int, width: int, num_trees: int, n_nodes: int,
                 tree_offsets=None):
        self.name = name
        self.parts = list(parts) if isinstance(parts, (list, tuple)) else [parts]
        self.tree_offsets = list(tree_offsets) if tree_offsets is not None else [0]
        self.num_classes = num_classes
        self.width = width
        self.num_trees = num_trees
        self.n_nodes = n_nodes


def tree_groups(tree_sizes: list[tuple[int, int]], limit: int) -> list[list[int]]:
    """Consecutive groups of (tree_id, n_nodes), in tree order, each within ``limit`` nodes.

    A single tree above the limit forms a group of its own.
    """
    groups, cur, size = [], [], 0
    for tree_id, n in tree_sizes:
        if cur and size + n > limit:
            groups.append(cur)
            cur, size = [], 0
        cur.append(tree_id)
        size += n
    if cur:
        groups.append(cur)
    return groups


def _write_groups(spark: SparkSession, layout: DataFrame, path: str, num_classes: int, **settings) -> tuple[list, list[int]]:
    """Voting models for a forest's groups of trees, and the position of each group's first tree."""
    sizes = [tuple(r) for r in layout.groupBy("tree_id").count().orderBy("tree_id").collect()]
    parts, offsets, done = [], [], 0
    for i, trees in enumerate(tree_groups(sizes, MODEL_COUNTS // num_classes) or [[]]):
        mine = layout.filter(F.col("tree_id").between(trees[0], trees[-1])) if trees else layout
        write_forest(spark, mine, f"{path}/{i}", num_classes=num_classes, num_trees=len(trees), **settings)
        parts.append(RandomForestClassificationModel.load(f"{path}/{i}"))
        offsets.append(done)
        done += len(trees)
    return parts, offsets


def _written(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


_CACHE: dict[tuple, Forest] = {}
_LOCK = threading.Lock()


def _cache_key(folder: str | None, stats, catalog: dict) -> tuple | None:
    if not folder:
        return None
    name = stats["model_name"]
    return folder, name, stats["content"], tuple(catalog[name]) if name in catalog else None


def load_given_forests(
    spark: SparkSession,
    nodes: DataFrame,
    models: DataFrame | None,
    names: list[str] | None = None,
    cache_key: str | None = None,
) -> dict[str, Forest]:
    """Voting models for saved forests given as heap-numbered node tables.

    ``models`` (the forest catalog) supplies the class count; a forest absent
    from it gets one class more than its largest leaf class. With a
    ``cache_key``, a converted forest is reused in this process for as long as
    its nodes and class count stay the same; their hash is taken on every call.
    """
    wanted = None if names is None else sorted(set(names))
    if wanted is not None:
        nodes = nodes.filter(F.col("model_name").isin(wanted))
    stats = (
        nodes.groupBy("model_name")
        .agg(
            F.count(F.lit(1)).alias("n_nodes"),
            F.countDistinct("tree_id").alias("n_trees"),
            F.max("split.feature").alias("max_feature"),
            F.max(F.when(F.col("is_leaf"), F.col("predict.predict"))).alias("max_class"),
            F.max(F.length(F.bin("node_id")) - 1).alias("depth"),
            F.sum(F.xxhash64(*[c for c in nodes.columns if c != "model_name"]).cast("decimal(38,0)")).alias("content"),
        )
        .collect()
    )
    catalog = {}
    if models is not None:
        q = models.select("model_name", "num_classes", "max_bins", "seed")
        if wanted is not None:
            q = q.filter(F.col("model_name").isin(wanted))
        catalog = {r["model_name"]: r for r in q.collect()}
    out: dict[str, Forest] = {}
    todo = []
    for r in stats:
        name = r["model_name"]
        key = _cache_key(cache_key, r, catalog)
        with _LOCK:
            hit = _CACHE.get(key) if key else None
        if hit is not None:
            out[name] = hit
        else:
            todo.append(r)
    if not todo:
        return out
    # node tables are small: written and read back, they take few tasks, whatever the session's number of shuffle partitions
    root = new_output_path(spark, "forests")
    usable = _written(scoring_nodes(nodes.filter(F.col("model_name").isin([r["model_name"] for r in todo]))), f"{root}/walks")
    layout = _written(heap_to_preorder(usable).join(
        usable.select("model_name", "tree_id", "node_id", "votes"), ["model_name", "tree_id", "node_id"]), f"{root}/layout")
    for i, r in enumerate(todo):
        name = r["model_name"]
        cat = catalog.get(name)
        max_class = int(r["max_class"]) if r["max_class"] is not None else 0
        k = int(cat["num_classes"]) if cat is not None else max_class + 1
        width = int(r["max_feature"]) + 1 if r["max_feature"] is not None else 0
        mine = layout.filter(F.col("model_name") == name)
        parts, offsets = _write_groups(
            spark, mine, f"{root}/{i}", max(k, 1), num_features=max(width, 1),
            max_depth=min(max(int(r["depth"] or 0), 1), 30),
            max_bins=int(cat["max_bins"]) if cat is not None else 32,
            seed=int(cat["seed"]) if cat is not None else 0,
        )
        forest = Forest(name, parts, max(k, 1), width, int(r["n_trees"]), int(r["n_nodes"]), offsets)
        out[name] = forest
        if cache_key:
            with _LOCK:
                _CACHE[_cache_key(cache_key, r, catalog)] = forest
    return out


def voting_copy(spark: SparkSession, model_path: str, name: str, num_classes: int,
                width: int, max_depth: int, max_bins: int, seed: int) -> Forest:
    """A voting forest for a ``pyspark.ml`` model saved at ``model_path``."""
    layout = ml_nodes_to_layout(spark.read.parquet(f"{model_path}/data"), name)
    parts, offsets = _write_groups(spark, layout, new_output_path(spark, "forests"), num_classes, num_features=max(width, 1),
                                   max_depth=max(min(max_depth, 30), 1), max_bins=max_bins, seed=seed)
    return Forest(name, parts, num_classes, width, offsets[-1] + parts[-1].getNumTrees, -1, offsets)
