"""Saved forests: node tables, their pre-order layout, and majority voting.

Saved forests arrive as one row per node, numbered as a heap (root 1,
children 2i and 2i+1). ``pyspark.ml`` stores trees with nodes numbered in
pre-order from 0. ``heap_to_preorder`` converts with joins and aggregates on
the node table, which is small and fixed (it does not grow with the data).

Scoring is majority voting: every tree gives one vote to the class of the
leaf it reaches, and the class with most votes wins, ties to the smallest.
``pyspark.ml`` averages class probabilities instead, so each forest is
written in the ``pyspark.ml`` model layout with one-hot class counts at every
node (see ``ordinal_forest.sources.models``). Its ``rawPrediction`` is then
exactly the vote tally, computed on the executors by Spark ML's own tree
traversal, with the model shipped once per executor.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordinal_forest.functions.text import with_fields

NODE_KEY = ["model_name", "tree_id", "node_id"]
TREE_KEY = ["model_name", "tree_id"]


def distinct_nodes(nodes: DataFrame) -> DataFrame:
    """One row per (model_name, tree_id, node_id); repeated rows are copies."""
    return nodes.dropDuplicates(NODE_KEY)


def heap_depth(node_id: str | Column = "node_id") -> Column:
    """floor(log2(node_id)) computed exactly from the binary digits."""
    c = F.col(node_id) if isinstance(node_id, str) else node_id
    return (F.length(F.bin(c)) - 1).cast("int")


def heap_to_preorder(nodes: DataFrame) -> DataFrame:
    """Renumber heap-numbered nodes in pre-order per tree.

    A node's id is the number of nodes of its tree that a pre-order walk visits
    before it: its ancestors, plus every node in a left subtree that branches
    off its path (whenever the path steps to a right child, the whole left
    sibling subtree came first). Subtree sizes come from exploding each node
    into its ancestor positions. Only existing nodes are counted, so the
    numbering is defined even for a damaged tree; for a complete tree it is
    the usual pre-order numbering.

    Returns ``model_name, tree_id, node_id, id, prediction, impurity,
    left_child, right_child, feature_index, threshold, gain, is_leaf``;
    children are -1 on leaves and null when an internal node's child is missing.
    """
    n = distinct_nodes(nodes).withColumn("depth", heap_depth("node_id"))
    present = n.select(*TREE_KEY, F.col("node_id").alias("anc"), F.lit(1).alias("present"))
    sizes = (
        n.select(*TREE_KEY, F.explode(F.sequence(F.lit(0), F.col("depth"))).alias("k"), "node_id")
        .select(*TREE_KEY, F.expr("shiftright(node_id, k)").alias("anc"))
        .groupBy(*TREE_KEY, "anc")
        .agg(F.count(F.lit(1)).alias("size"))
    )
    steps = (
        n.filter(F.col("depth") >= 1)
        .select(*TREE_KEY, "node_id", F.explode(F.sequence(F.lit(1), F.col("depth"))).alias("k"))
        .select(*TREE_KEY, "node_id", F.expr("shiftright(node_id, k)").alias("anc"),
                F.expr("shiftright(node_id, k - 1)").alias("c"))
    )
    before_self = steps.join(present, [*TREE_KEY, "anc"], "left").select(
        *TREE_KEY, "node_id", F.coalesce("present", F.lit(0)).alias("cnt")
    )
    before_left = (
        steps.filter(F.col("c") % 2 == 1)
        .select(*TREE_KEY, "node_id", (F.col("c") - 1).alias("anc"))
        .join(sizes, [*TREE_KEY, "anc"])
        .select(*TREE_KEY, "node_id", F.col("size").alias("cnt"))
    )
    before = before_self.unionByName(before_left).groupBy(*NODE_KEY).agg(F.sum("cnt").alias("before"))
    pre = n.join(before, NODE_KEY, "left").withColumn("id", F.coalesce(F.col("before"), F.lit(0)).cast("int"))
    ids = pre.select(*TREE_KEY, "node_id", "id")
    left = ids.select(*TREE_KEY, F.col("node_id").alias("left_node_id"), F.col("id").alias("left_child"))
    right = ids.select(*TREE_KEY, F.col("node_id").alias("right_node_id"), F.col("id").alias("right_child"))
    out = pre.join(left, [*TREE_KEY, "left_node_id"], "left").join(right, [*TREE_KEY, "right_node_id"], "left")
    leaf = F.col("is_leaf")
    return out.select(
        "model_name",
        "tree_id",
        "node_id",
        "id",
        F.col("predict.predict").alias("prediction"),
        "impurity",
        F.when(leaf, F.lit(-1)).otherwise(F.col("left_child")).cast("int").alias("left_child"),
        F.when(leaf, F.lit(-1)).otherwise(F.col("right_child")).cast("int").alias("right_child"),
        F.when(leaf, F.lit(-1)).otherwise(F.col("split.feature")).cast("int").alias("feature_index"),
        F.when(leaf, F.lit(None)).otherwise(F.col("split.threshold")).cast("double").alias("threshold"),
        F.col("info_gain").alias("gain"),
        leaf.alias("is_leaf"),
    )


def _unfold_tree(tree: pd.DataFrame) -> pd.DataFrame:
    """Every walk through one tree by its stored child ids, each step at a heap position of its own."""
    nodes = {r.node_id: r for r in tree.itertuples()}
    steps, waiting = [], [(1, 1, frozenset())]
    while waiting:
        place, node_id, passed = waiting.pop()
        node = nodes.get(node_id) if node_id not in passed else None
        follow = node is not None and node.tests and place < 1 << 61
        steps.append((tree.model_name.iat[0], tree.tree_id.iat[0], place, None if node is None else node_id, follow))
        if follow:
            waiting += [(2 * place + side, child, passed | {node_id}) for side, child in enumerate((node.left_node_id, node.right_node_id))]
    return pd.DataFrame(steps, columns=["model_name", "tree_id", "place", "node_id", "follow"]).astype({"node_id": "Int64"})


def scoring_nodes(nodes: DataFrame) -> DataFrame:
    """Each tree as its walks run, with dead ends made into silent leaves.

    A walk starts at node 1 and follows the stored child ids, whatever their
    numbers. It ends without a vote where it needs a node, a split feature, a
    threshold or a child id that is missing, or where it comes back to a node it
    has passed. Only that side of a damaged node is silenced: rows that go to the
    other side still reach their leaf. The result is a complete binary tree per
    forest tree, numbered as a heap, in which ``votes`` tells real leaves from
    dead ends and ``stored_id`` is the id of the node as saved. Node tables are
    small, and a task holds one tree at a time.
    """
    n = distinct_nodes(nodes)
    tests = ~F.col("is_leaf") & F.col("split.feature").isNotNull() & F.col("split.threshold").isNotNull()
    steps = n.select(*NODE_KEY, F.coalesce(tests, F.lit(False)).alias("tests"), "left_node_id", "right_node_id").groupBy(*TREE_KEY).applyInPandas(
        _unfold_tree, "model_name string, tree_id int, place long, node_id int, follow boolean")
    follow, place = F.col("follow"), F.col("place")
    return steps.join(n, NODE_KEY, "left").select(
        "model_name", "tree_id", place.alias("node_id"),
        F.coalesce("predict", F.struct(F.lit(0.0).alias("predict"), F.lit(0.0).alias("prob"))).alias("predict"), "impurity",
        (~follow).alias("is_leaf"),
        F.when(follow, F.col("split")).alias("split"),
        F.when(follow, place * 2).alias("left_node_id"),
        F.when(follow, place * 2 + 1).alias("right_node_id"),
        F.when(follow, F.col("info_gain")).alias("info_gain"),
        F.coalesce("is_leaf", F.lit(False)).alias("votes"),
        F.col("node_id").alias("stored_id"),
    )


def leaf_numbers(nodes: DataFrame) -> DataFrame:
    """Which saved leaf each leaf number of a voting forest stands for.

    Spark ML numbers the leaves of a tree from 0 in pre-order (``leafCol``).
    Returns ``model_name, tree_id, leaf, stored_id`` without dead ends; a damaged
    tree can reach one saved leaf under several numbers.
    """
    walks = scoring_nodes(nodes)
    leaves = heap_to_preorder(walks).where("is_leaf").select(*NODE_KEY, "id")
    number = F.row_number().over(Window.partitionBy(*TREE_KEY).orderBy("id")) - 1
    return leaves.withColumn("leaf", number).join(walks.where("votes").select(*NODE_KEY, "stored_id"), NODE_KEY).select(*TREE_KEY, "leaf", "stored_id")


def ml_nodes_to_layout(data: DataFrame, model_name: str) -> DataFrame:
    """The node table of a ``pyspark.ml`` forest (its ``data`` folder) in the layout above."""
    nd = F.col("nodeData")
    is_leaf = nd["leftChild"] < 0
    return data.select(
        F.lit(model_name).alias("model_name"),
        F.col("treeID").alias("tree_id"),
        F.lit(None).cast("int").alias("node_id"),
        nd["id"].alias("id"),
        nd["prediction"].alias("prediction"),
        nd["impurity"].alias("impurity"),
        nd["leftChild"].alias("left_child"),
        nd["rightChild"].alias("right_child"),
        F.when(is_leaf, F.lit(-1)).otherwise(nd["split"]["featureIndex"]).alias("feature_index"),
        F.when(is_leaf, F.lit(None)).otherwise(
            F.element_at(nd["split"]["leftCategoriesOrThreshold"], 1)
        ).cast("double").alias("threshold"),
        nd["gain"].alias("gain"),
        is_leaf.alias("is_leaf"),
        F.lit(True).alias("votes"),
    )


def vote(
    forest,
    df: DataFrame,
    features: str,
    votes: str = "votes",
    prediction: str = "prediction",
) -> DataFrame:
    """Majority vote of a voting forest over an ``array<double>`` column.

    ``forest`` is a loaded forest (one or more models over groups of its
    trees) or a single voting ``pyspark.ml`` model. Adds ``votes`` (array<int>,
    one count per class, summed over the groups) and ``prediction`` (the class
    with most votes, ties to the smallest, as a double). Positions the forest
    tests beyond the end of an input array must be padded by the caller.
    """
    parts = getattr(forest, "parts", None) or [forest]
    tmp_vec = f"__{votes}_vec"
    raws = [f"__{votes}_raw{i}" for i in range(len(parts))]
    scored = df.withColumn(tmp_vec, array_to_vector(F.col(features)))
    for model, raw in zip(parts, raws):
        m = model.copy()
        m.setFeaturesCol(tmp_vec).setRawPredictionCol(raw).setProbabilityCol("").setPredictionCol("")
        scored = m.transform(scored)
    tallies = [vector_to_array(F.col(raw)).cast("array<int>") for raw in raws]
    total = tallies[0]
    for t in tallies[1:]:
        total = F.zip_with(total, t, lambda a, b: a + b)
    scored = with_fields(scored, **{votes: total})
    return scored.withColumn(prediction, top_class(votes)).drop(tmp_vec, *raws)


def leaves_reached(forest, df: DataFrame, features: str, leaves: str = "leaves") -> DataFrame:
    """Add ``leaves``: for each tree of the forest, in order, the number of the leaf a row reaches."""
    scored, columns = df.withColumn("_vector", array_to_vector(F.col(features))), []
    for i, part in enumerate(forest.parts):
        columns.append(f"_leaves{i}")
        m = part.copy().setFeaturesCol("_vector").setRawPredictionCol("").setProbabilityCol("").setPredictionCol("")
        scored = m.setLeafCol(columns[-1]).transform(scored)
    reached = F.concat(*[vector_to_array(F.col(c)).cast("array<int>") for c in columns])
    return scored.withColumn(leaves, reached).drop("_vector", *columns)


def top_class(votes: str | Column) -> Column:
    """Index of the first largest count, as a double: ties go to the smallest class.

    Null when no tree voted (every walk ended at a damaged node).
    """
    v = F.col(votes) if isinstance(votes, str) else votes
    return F.when(F.array_max(v) > 0, (F.array_position(v, F.array_max(v)) - 1).cast("double"))


def is_tie(votes: str | Column) -> Column:
    """True when two or more classes share the largest count."""
    v = F.col(votes) if isinstance(votes, str) else votes
    top = F.array_max(v)
    return F.size(F.filter(v, lambda c: c == top)) > 1


def pad_to(values: str | Column, width: int) -> Column:
    """The array padded with zeros to at least ``width`` entries (positions beyond read 0)."""
    v = F.col(values) if isinstance(values, str) else values
    missing = F.greatest(F.lit(width) - F.size(v), F.lit(0))
    return F.concat(v, F.array_repeat(F.lit(0.0), missing))
