"""Reference SQL (DuckDB dialect) for scoring with saved forests.

Trees are walked with a recursive query: every (row, tree) starts at node 1
and steps to left_node_id when x[feature] <= threshold, else to
right_node_id, until a leaf. Votes are counted per class and the class with
most votes wins, ties to the smallest. It shares no code with the Spark path.

A walk that needs a missing node, split or child id, or comes back to a node,
reaches no leaf, so its tree casts no vote. Leaves vote for whole
classes in [0, num_classes).
"""

from ordinal_forest.plans.libsvm_sql import PARSED_LIBSVM
from ordinal_forest.plans.observations_sql import BAND, DECIMAL_RE, PARSED_LINES


def forest_walk(model_sql: str, rows_cte: str) -> str:
    """CTEs ``walk``, ``votes`` and ``pred`` for rows (row_id, model_name, x list) of ``rows_cte``."""
    return f"""
nodes0 AS (SELECT DISTINCT ON (model_name, tree_id, node_id) * FROM forest_nodes WHERE {model_sql}),
nodes AS (SELECT a.*, NOT a.is_leaf AND a.split.feature IS NOT NULL AND a.split.threshold IS NOT NULL AS follow,
                 coalesce((SELECT m.num_classes FROM forest_models m WHERE m.model_name = a.model_name),
                          (SELECT CAST(max(b.predict.predict) AS INTEGER) + 1 FROM nodes0 b
                           WHERE b.model_name = a.model_name AND b.is_leaf)) AS k
          FROM nodes0 a),
trees AS (SELECT DISTINCT model_name, tree_id FROM nodes),
walk AS (
  WITH RECURSIVE w(row_id, model_name, tree_id, node_id) AS (
    SELECT r.row_id, r.model_name, t.tree_id, 1 FROM {rows_cte} r JOIN trees t USING (model_name)
    UNION
    SELECT w.row_id, w.model_name, w.tree_id,
           CASE WHEN coalesce(r.x[n.split.feature + 1], 0) <= n.split.threshold THEN n.left_node_id
                ELSE n.right_node_id END
    FROM w JOIN nodes n ON n.model_name = w.model_name AND n.tree_id = w.tree_id AND n.node_id = w.node_id
           JOIN {rows_cte} r ON r.row_id = w.row_id
    WHERE n.follow)
  SELECT * FROM w),
leaf_votes AS (SELECT w.row_id, w.model_name, n.predict.predict AS cls
               FROM walk w JOIN nodes n USING (model_name, tree_id, node_id)
               WHERE n.is_leaf AND n.predict.predict = floor(n.predict.predict)
                 AND n.predict.predict >= 0 AND n.predict.predict < n.k),
votes AS (SELECT row_id, model_name, cls, count(*) AS c FROM leaf_votes GROUP BY ALL),
pred AS (SELECT row_id, model_name, first(cls ORDER BY c DESC, cls) AS prediction,
                max(c) AS top_votes, count(*) FILTER (WHERE c = (SELECT max(c2.c) FROM votes c2 WHERE c2.row_id = votes.row_id AND c2.model_name = votes.model_name)) > 1 AS is_tie
         FROM votes GROUP BY row_id, model_name)
"""


def _libsvm_scored(model: str) -> str:
    return "WITH " + PARSED_LIBSVM + """,
rows AS (SELECT line_id AS row_id, '""" + model + """' AS model_name,
                list_transform(generate_series(1, coalesce(list_max(indices), 0) + 64),
                               lambda i: coalesce("values"[list_position(indices, i)], 0)) AS x
         FROM valid),
""" + forest_walk(f"model_name = '{model}'", "rows") + """,
scored AS (SELECT v.line_id, v.dataset, v.label, p.prediction, p.top_votes, p.is_tie
           FROM valid v LEFT JOIN pred p ON p.row_id = v.line_id)
"""


M = "fire_default_v1"
FAR = "(prediction <> label - 1 AND prediction <> label AND prediction <> label + 1)"

PREDICT_LIBSVM_GIVEN_FOREST_SQL = _libsvm_scored(M) + "SELECT line_id, dataset, label, prediction FROM scored"

EVALUATE_GIVEN_FOREST_SQL = _libsvm_scored(M) + f"""
SELECT dataset, CAST(count(*) AS BIGINT) AS n_test,
       CAST(count(*) FILTER (WHERE prediction <> label) AS BIGINT) AS n_wrong,
       CAST(count(*) FILTER (WHERE {FAR}) AS BIGINT) AS n_far,
       count(*) FILTER (WHERE prediction <> label) / count(*) AS total_error,
       count(*) FILTER (WHERE {FAR}) / count(*) AS approx_error
FROM scored GROUP BY dataset
"""

MISCLASSIFIED_LINES_GIVEN_FOREST_SQL = _libsvm_scored(M) + """
SELECT line_id, dataset, label, prediction FROM scored WHERE prediction <> label
"""

BEYOND_TOLERANCE_LINES_GIVEN_FOREST_SQL = _libsvm_scored(M) + f"""
SELECT line_id, dataset, label, prediction FROM scored WHERE {FAR}
"""

CONFUSION_MATRIX_GIVEN_FOREST_SQL = _libsvm_scored(M) + """
SELECT dataset, label, prediction, CAST(count(*) AS BIGINT) AS n_lines FROM scored GROUP BY ALL
"""

PER_CLASS_ERROR_GIVEN_FOREST_SQL = _libsvm_scored(M) + f"""
SELECT dataset, label, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE prediction <> label) AS BIGINT) AS n_wrong,
       CAST(count(*) FILTER (WHERE {FAR}) AS BIGINT) AS n_far,
       count(*) FILTER (WHERE prediction <> label) / count(*) AS error,
       count(*) FILTER (WHERE {FAR}) / count(*) AS far_error
FROM scored GROUP BY dataset, label
"""

VOTE_COUNTS_GIVEN_FOREST_SQL = _libsvm_scored(M) + """,
k AS (SELECT num_classes FROM forest_models WHERE model_name = '""" + M + """'),
grid AS (SELECT s.line_id, c.cls FROM scored s, (SELECT unnest(range((SELECT num_classes FROM k))) AS cls) c),
tally AS (SELECT g.line_id, g.cls, CAST(coalesce(v.c, 0) AS INTEGER) AS c
          FROM grid g LEFT JOIN votes v ON v.row_id = g.line_id AND v.cls = g.cls)
SELECT s.line_id, list(t.c ORDER BY t.cls) AS votes, CAST(any_value(s.top_votes) AS INTEGER) AS top_votes,
       any_value(s.is_tie) AS is_tie, any_value(s.prediction) AS prediction
FROM scored s JOIN tally t USING (line_id) GROUP BY s.line_id
"""

VOTE_MARGIN_GIVEN_FOREST_SQL = _libsvm_scored(M) + """,
ranked AS (SELECT row_id, c, row_number() OVER (PARTITION BY row_id ORDER BY c DESC, cls) AS rk,
                  sum(c) OVER (PARTITION BY row_id) AS total FROM votes)
SELECT s.line_id, s.dataset, s.prediction,
       CAST(max(r.c) FILTER (WHERE r.rk = 1) AS INTEGER) AS top_votes,
       CAST(coalesce(max(r.c) FILTER (WHERE r.rk = 2), 0) AS INTEGER) AS runner_up_votes,
       (max(r.c) FILTER (WHERE r.rk = 1) - coalesce(max(r.c) FILTER (WHERE r.rk = 2), 0)) / any_value(r.total) AS margin
FROM scored s LEFT JOIN ranked r ON r.row_id = s.line_id GROUP BY s.line_id, s.dataset, s.prediction
"""

TIE_RATE_BY_DATASET_SQL = _libsvm_scored(M) + """
SELECT dataset, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(*) FILTER (WHERE is_tie) AS BIGINT) AS n_ties,
       count(*) FILTER (WHERE is_tie) / count(*) AS tie_share
FROM scored GROUP BY dataset
"""


def obs_scored(model: str, kind_filter: str) -> str:
    return "WITH " + PARSED_LINES + """,
num AS (SELECT * FROM parsed WHERE status = 'ok' """ + kind_filter + """
          AND coalesce(list_bool_and(list_transform(tokens, lambda x: regexp_matches(x, '""" + DECIMAL_RE + """'))),
                       true)),
rows AS (SELECT line_id AS row_id, '""" + model + """' AS model_name,
                list_transform(tokens, lambda x: CAST(x AS DOUBLE)) AS x FROM num),
""" + forest_walk(f"model_name = '{model}'", "rows") + """,
scored AS (SELECT n.*, p.prediction FROM num n LEFT JOIN pred p ON p.row_id = n.line_id)
"""


CLASSIFY_OBSERVATION_LINES_SQL = obs_scored(M, "") + """
SELECT line_id, batch, kind, n_features, prediction FROM scored
"""

EVALUATE_FOREST_ON_UPLOADS_SQL = obs_scored(M, "AND kind = 'fire'") + """,
lab AS (SELECT batch, prediction, CAST(""" + BAND.format(t="target") + """ AS DOUBLE) AS label FROM scored)
SELECT batch, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE prediction <> label) AS BIGINT) AS n_wrong,
       CAST(count(*) FILTER (WHERE """ + FAR + """) AS BIGINT) AS n_far,
       count(*) FILTER (WHERE prediction <> label) / count(*) AS total_error,
       count(*) FILTER (WHERE """ + FAR + """) / count(*) AS approx_error
FROM lab GROUP BY batch
"""
