"""Reference SQL (DuckDB dialect) for the forest-structure jobs."""

NODES = """
n AS (SELECT DISTINCT ON (model_name, tree_id, node_id) *, CAST(floor(log2(node_id)) AS INTEGER) AS depth
      FROM forest_nodes)
"""

FOREST_SUMMARY_SQL = "WITH " + NODES + """,
s AS (SELECT model_name, CAST(count(DISTINCT tree_id) AS BIGINT) AS n_trees_found, CAST(count(*) AS BIGINT) AS n_nodes,
             CAST(count(*) FILTER (WHERE is_leaf) AS BIGINT) AS n_leaves, max(depth) AS depth_found,
             CAST(max(split.feature) + 1 AS INTEGER) AS width,
             CAST(count(DISTINCT predict.predict) FILTER (WHERE is_leaf) AS BIGINT) AS n_classes_used
      FROM n GROUP BY model_name)
SELECT m.model_name, m.num_trees, m.max_depth, coalesce(n_trees_found, 0) AS n_trees_found,
       coalesce(n_nodes, 0) AS n_nodes, coalesce(n_leaves, 0) AS n_leaves, depth_found, width,
       coalesce(n_classes_used, 0) AS n_classes_used
FROM forest_models m LEFT JOIN s USING (model_name)
"""

FOREST_TREE_SHAPES_SQL = "WITH " + NODES + """
SELECT model_name, tree_id, CAST(count(*) AS BIGINT) AS n_nodes, CAST(count(*) FILTER (WHERE is_leaf) AS BIGINT) AS n_leaves,
       max(depth) AS depth, CAST(count(DISTINCT split.feature) FILTER (WHERE NOT is_leaf) AS BIGINT) AS n_features_used
FROM n GROUP BY ALL
"""

FOREST_FEATURE_USAGE_SQL = "WITH " + NODES + """
SELECT model_name, split.feature AS feature, CAST(count(*) AS BIGINT) AS n_splits,
       CAST(count(DISTINCT tree_id) AS BIGINT) AS n_trees, sum(info_gain) AS total_gain,
       min(split.threshold) AS min_threshold, max(split.threshold) AS max_threshold
FROM n WHERE NOT is_leaf GROUP BY ALL
"""

FOREST_LEAF_CLASSES_SQL = "WITH " + NODES + """,
c AS (SELECT model_name, predict.predict AS class, CAST(count(*) AS BIGINT) AS n_leaves FROM n WHERE is_leaf GROUP BY ALL)
SELECT model_name, class, n_leaves, n_leaves / sum(n_leaves) OVER (PARTITION BY model_name) AS share FROM c
"""

VALIDATE_FOREST_NODES_SQL = "WITH " + NODES + """,
j AS (SELECT n.*, m.num_classes, m.num_trees, m.max_depth FROM n JOIN forest_models m USING (model_name)),
flags AS (
  SELECT j.model_name,
    NOT j.is_leaf AND (j.left_node_id IS DISTINCT FROM 2 * j.node_id OR j.right_node_id IS DISTINCT FROM 2 * j.node_id + 1
        OR NOT EXISTS (SELECT 1 FROM n c WHERE c.model_name = j.model_name AND c.tree_id = j.tree_id AND c.node_id = j.left_node_id)
        OR NOT EXISTS (SELECT 1 FROM n c WHERE c.model_name = j.model_name AND c.tree_id = j.tree_id AND c.node_id = j.right_node_id)) AS bad_child,
    j.node_id <> 1 AND NOT EXISTS (SELECT 1 FROM n p WHERE p.model_name = j.model_name AND p.tree_id = j.tree_id
                                   AND p.node_id = j.node_id // 2 AND NOT p.is_leaf) AS orphan,
    j.is_leaf AND (j.split IS NOT NULL OR j.left_node_id IS NOT NULL OR j.right_node_id IS NOT NULL) AS bad_leaf,
    j.predict.predict IS NULL OR j.predict.predict <> floor(j.predict.predict) OR j.predict.predict < 0
        OR j.predict.predict >= j.num_classes AS bad_class,
    j.depth > j.max_depth AS too_deep
  FROM j),
c AS (SELECT model_name, CAST(count(*) FILTER (WHERE bad_child) AS BIGINT) AS bad_children,
             CAST(count(*) FILTER (WHERE orphan) AS BIGINT) AS orphans,
             CAST(count(*) FILTER (WHERE bad_leaf) AS BIGINT) AS bad_leaves,
             CAST(count(*) FILTER (WHERE bad_class) AS BIGINT) AS bad_classes,
             CAST(count(*) FILTER (WHERE too_deep) AS BIGINT) AS too_deep FROM flags GROUP BY model_name),
t AS (SELECT m.model_name,
             CAST(m.num_trees - (SELECT count(DISTINCT tree_id) FROM n WHERE n.model_name = m.model_name AND node_id = 1
                                  AND tree_id >= 0 AND tree_id < m.num_trees) AS BIGINT) AS missing_roots,
             CAST((SELECT count(DISTINCT tree_id) FROM n WHERE n.model_name = m.model_name
                   AND (tree_id < 0 OR tree_id >= m.num_trees)) AS BIGINT) AS extra_trees
      FROM forest_models m)
SELECT t.model_name, coalesce(bad_children, 0) AS bad_children, coalesce(orphans, 0) AS orphans,
       coalesce(bad_leaves, 0) AS bad_leaves, coalesce(bad_classes, 0) AS bad_classes, coalesce(too_deep, 0) AS too_deep,
       missing_roots, extra_trees,
       coalesce(bad_children, 0) + coalesce(orphans, 0) + coalesce(bad_leaves, 0) + coalesce(bad_classes, 0)
         + coalesce(too_deep, 0) + missing_roots + extra_trees = 0 AS ok
FROM t LEFT JOIN c USING (model_name)
"""

# Pre-order position by path comparison: v comes before u when v is a proper
# ancestor of u, or when, cut to the shallower depth, v's path is further left.
EXPORT_FOREST_ML_LAYOUT_SQL = "WITH " + NODES + """,
pre AS (SELECT u.model_name, u.tree_id, u.node_id,
               CAST(count(v.node_id) AS INTEGER) AS id
        FROM n u LEFT JOIN n v ON v.model_name = u.model_name AND v.tree_id = u.tree_id
          AND ((v.node_id >> (v.depth - least(u.depth, v.depth))) < (u.node_id >> (u.depth - least(u.depth, v.depth)))
               OR ((v.node_id >> (v.depth - least(u.depth, v.depth))) = (u.node_id >> (u.depth - least(u.depth, v.depth)))
                   AND v.depth < u.depth))
        GROUP BY ALL)
SELECT n.model_name, n.tree_id, p.id, n.predict.predict AS prediction, n.impurity,
       CASE WHEN n.is_leaf THEN -1 ELSE pl.id END AS left_child,
       CASE WHEN n.is_leaf THEN -1 ELSE pr.id END AS right_child,
       CASE WHEN n.is_leaf THEN -1 ELSE n.split.feature END AS feature_index,
       CASE WHEN n.is_leaf THEN NULL ELSE n.split.threshold END AS threshold
FROM n JOIN pre p USING (model_name, tree_id, node_id)
LEFT JOIN pre pl ON pl.model_name = n.model_name AND pl.tree_id = n.tree_id AND pl.node_id = n.left_node_id
LEFT JOIN pre pr ON pr.model_name = n.model_name AND pr.tree_id = n.tree_id AND pr.node_id = n.right_node_id
"""

FOREST_LEAF_RULES_SQL = "WITH " + NODES + """,
leaf AS (SELECT * FROM n WHERE is_leaf),
steps AS (SELECT l.model_name, l.tree_id, l.node_id, a.depth AS adepth,
                 struct_pack(feature := a.split.feature,
                             le := coalesce((l.node_id >> (l.depth - a.depth - 1)) = a.left_node_id, false),
                             threshold := a.split.threshold) AS c
          FROM leaf l JOIN n a ON a.model_name = l.model_name AND a.tree_id = l.tree_id AND NOT a.is_leaf
            AND a.depth < l.depth AND (l.node_id >> (l.depth - a.depth)) = a.node_id)
SELECT l.model_name, l.tree_id, l.node_id, l.predict.predict AS prediction,
       CAST(count(s.c) AS INTEGER) AS depth,
       coalesce(list(s.c ORDER BY s.adepth) FILTER (WHERE s.c IS NOT NULL), []) AS conditions
FROM leaf l LEFT JOIN steps s USING (model_name, tree_id, node_id) GROUP BY l.model_name, l.tree_id, l.node_id, l.predict.predict
"""
