"""Forest layout and majority voting against hand-computed answers."""

import random

from pyspark.sql import functions as F

from ordinal_forest.operators.forest import heap_to_preorder, pad_to, vote
from ordinal_forest.sources.models import load_given_forests

NODE_SCHEMA = (
    "model_name string, tree_id int, node_id int, predict struct<predict:double,prob:double>, impurity double, "
    "is_leaf boolean, split struct<feature:int,threshold:double,feature_type:int,categories:array<double>>, "
    "left_node_id int, right_node_id int, info_gain double"
)
MODEL_SCHEMA = "model_name string, num_classes int, num_trees int, max_depth int, max_bins int, seed int"


def internal(model, tree, node, feature, threshold, cls=0.0):
    return (model, tree, node, (cls, 0.5), 0.5, False, (feature, threshold, 0, []), 2 * node, 2 * node + 1, 0.1)


def leaf(model, tree, node, cls):
    return (model, tree, node, (float(cls), 1.0), 0.0, True, None, None, None, None)


def three_tree_forest(model="f6"):
    """Three thresholds trees over (qty, cents, disc, tax): a on qty, b on disc, c on tax."""
    return [
        internal(model, 0, 1, 0, 15.0), leaf(model, 0, 2, 2), internal(model, 0, 3, 0, 35.0),
        leaf(model, 0, 6, 3), leaf(model, 0, 7, 4),
        internal(model, 1, 1, 2, 2.0), leaf(model, 1, 2, 2), internal(model, 1, 3, 2, 7.0),
        leaf(model, 1, 6, 3), leaf(model, 1, 7, 4),
        internal(model, 2, 1, 3, 3.0), leaf(model, 2, 2, 1), leaf(model, 2, 3, 4),
    ]


def _forest(spark, rows, name="f6", key=None):
    nodes = spark.createDataFrame(rows, NODE_SCHEMA)
    models = spark.createDataFrame([(name, 6, 3, 5, 16, 1)], MODEL_SCHEMA)
    return load_given_forests(spark, nodes, models, [name], cache_key=key)[name]


def test_three_tree_votes_and_ties(spark):
    f = _forest(spark, three_tree_forest())
    assert f.width == 4 and f.num_classes == 6
    rows = [
        (1, [15.0, 100.0, 2.0, 0.0]),  # 2, 2, 1: a value on the threshold goes left
        (2, [16.0, 100.0, 3.0, 4.0]),  # 3, 3, 4
        (3, [36.0, 100.0, 0.0, 4.0]),  # 4, 2, 4
        (4, [36.0, 100.0, 0.0, 3.0]),  # 4, 2, 1: a three-way tie goes to the smallest class
        (5, [36.0]),                    # positions beyond the input read 0: 4, 2, 1
    ]
    df = spark.createDataFrame(rows, "id long, x array<double>").withColumn("x", pad_to("x", f.width))
    got = {r["id"]: (r["prediction"], r["votes"]) for r in vote(f, df, "x").collect()}
    assert got[1] == (2.0, [0, 1, 2, 0, 0, 0])
    assert got[2] == (3.0, [0, 0, 0, 2, 1, 0])
    assert got[3] == (4.0, [0, 0, 1, 0, 2, 0])
    assert got[4] == (1.0, [0, 1, 1, 0, 1, 0])
    assert got[5][0] == 1.0


def test_only_walks_that_need_a_missing_part_lose_their_vote(spark):
    rows = three_tree_forest("dmg")
    # tree 1 loses its split at the root; the right child of tree 2 is missing
    rows[5] = ("dmg", 1, 1, (3.0, 0.5), 0.5, False, None, 2, 3, 0.1)
    rows[10] = ("dmg", 2, 1, (0.0, 0.5), 0.5, False, (3, 3.0, 0, []), 2, 9, 0.1)
    f = _forest(spark, rows, "dmg")
    df = spark.createDataFrame([(1, [36.0, 0.0, 0.0, 0.0]), (2, [36.0, 0.0, 0.0, 4.0])], "id long, x array<double>")
    got = {r.id: (r.votes, r.prediction) for r in vote(f, df, "x").collect()}
    assert got == {1: ([0, 1, 0, 0, 1, 0], 1.0), 2: ([0, 0, 0, 0, 1, 0], 4.0)}


def test_walks_follow_the_stored_child_ids(spark):
    rows = three_tree_forest("ids")
    rows[0] = ("ids", 0, 1, (0.0, 0.5), 0.5, False, (0, 15.0, 0, []), 6, 2, 0.1)  # children elsewhere than in a heap
    rows[5] = ("ids", 1, 1, (0.0, 0.5), 0.5, False, (2, 2.0, 0, []), 1, 3, 0.1)  # its left child is itself
    rows[10] = ("ids", 2, 1, (0.0, 0.5), 0.5, False, (3, 3.0, 0, []), None, 2, 0.1)
    f = _forest(spark, rows, "ids")
    df = spark.createDataFrame([(1, [0.0, 0.0, 0.0, 0.0]), (2, [20.0, 0.0, 5.0, 4.0])], "id long, x array<double>")
    got = {r.id: (r.votes, r.prediction) for r in vote(f, df, "x").collect()}
    assert got == {1: ([0, 0, 0, 1, 0, 0], 3.0), 2: ([0, 1, 1, 1, 0, 0], 1.0)}


def _random_tree(rng, node=1, depth=0, max_depth=5, out=None):
    out = [] if out is None else out
    if depth < max_depth and rng.random() < 0.7:
        out.append(internal("r", 0, node, rng.randrange(4), rng.random()))
        _random_tree(rng, 2 * node, depth + 1, max_depth, out)
        _random_tree(rng, 2 * node + 1, depth + 1, max_depth, out)
    else:
        out.append(leaf("r", 0, node, rng.randrange(6)))
    return out


def _preorder(nodes):
    ids, by = {}, {n[2]: n for n in nodes}

    def walk(node):
        ids[node] = len(ids)
        if not by[node][5]:
            walk(2 * node)
            walk(2 * node + 1)

    walk(1)
    return ids


def test_preorder_numbering_matches_depth_first_walk(spark):
    rng = random.Random(7)
    for trial in range(5):
        nodes = _random_tree(rng)
        expected = _preorder(nodes)
        df = spark.createDataFrame([(f"r{trial}",) + n[1:] for n in nodes], NODE_SCHEMA)
        got = {r["node_id"]: (r["id"], r["left_child"], r["right_child"]) for r in heap_to_preorder(df).collect()}
        for node, pid in expected.items():
            left = expected.get(2 * node, -1)
            right = expected.get(2 * node + 1, -1)
            assert got[node] == (pid, left, right)


def test_written_forest_scores_like_a_direct_walk(spark, small):
    """The saved catalogue forest, voted through Spark ML, equals a plain Python walk."""
    from ordinal_forest.plans.scoring import scored_libsvm

    nodes = {(r.tree_id, r.node_id): r for r in
             spark.read.parquet(f"{small}/forest_nodes.parquet").filter(F.col("model_name") == "fire_default_v1").collect()}
    trees = sorted({t for t, _ in nodes})
    got = scored_libsvm(spark, small).select("indices", "values", "votes").collect()
    assert got
    for r in got:
        x = dict(zip(r["indices"], r["values"]))
        votes = [0] * 6
        for t in trees:
            n = 1
            while not nodes[(t, n)].is_leaf:
                s = nodes[(t, n)].split
                n = nodes[(t, n)].left_node_id if x.get(s.feature + 1, 0.0) <= s.threshold else nodes[(t, n)].right_node_id
            votes[int(nodes[(t, n)].predict.predict)] += 1
        assert votes == r["votes"]


def test_large_forest_split_into_tree_groups_votes_the_same(spark, small, monkeypatch):
    """A forest above the bound of one model is scored as several tree groups."""
    import ordinal_forest.sources.models as models
    from ordinal_forest.plans.libsvm import valid_lines
    from ordinal_forest.operators.libsvm import dense_features

    nodes = spark.read.parquet(f"{small}/forest_nodes.parquet")
    catalog = spark.read.parquet(f"{small}/forest_models.parquet")
    whole = load_given_forests(spark, nodes, catalog, ["fire_default_v1"])["fire_default_v1"]
    monkeypatch.setattr(models, "MODEL_COUNTS", 60 * 6)
    split = load_given_forests(spark, nodes, catalog, ["fire_default_v1"])["fire_default_v1"]
    assert len(whole.parts) == 1 and len(split.parts) > 4
    v = valid_lines(spark, small).withColumn("x", dense_features("indices", "values", whole.width))
    a = {r["line_id"]: (r["votes"], r["prediction"]) for r in vote(whole, v, "x").collect()}
    b = {r["line_id"]: (r["votes"], r["prediction"]) for r in vote(split, v, "x").collect()}
    assert a == b and len(a) > 0
