"""Reference SQL (DuckDB dialect) for the renewal of saved forests."""

from ordinal_forest.plans.observations_sql import BAND
from ordinal_forest.plans.scoring_sql import M, obs_scored

REFIT_FOREST_LEAVES_SQL = obs_scored(M, "AND kind = 'fire'") + """,
reached AS (SELECT w.tree_id, w.node_id, CAST(""" + BAND.format(t="s.target") + """ AS DOUBLE) AS label, count(*) AS n
            FROM walk w JOIN scored s ON s.line_id = w.row_id GROUP BY ALL),
best AS (SELECT tree_id, node_id, CAST(sum(n) AS BIGINT) AS n_rows, first(label ORDER BY n DESC, label) AS label FROM reached GROUP BY ALL)
SELECT tree_id, node_id, coalesce(n_rows, 0) AS n_rows, nodes.predict.predict AS old_class, coalesce(label, nodes.predict.predict) AS new_class
FROM nodes LEFT JOIN best USING (tree_id, node_id) WHERE is_leaf
"""
