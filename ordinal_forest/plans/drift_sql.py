"""Reference SQL (DuckDB dialect) for the drift of LibSVM files.

Every line is filled up with its absent zeros here, which the job avoids.
"""

import re

from ordinal_forest.plans.libsvm_sql import PARSED_LIBSVM

_PARSED_TRAINING = re.sub(r"\b(l[0-3]|lib|valid)\b", r"t_\1", PARSED_LIBSVM).replace("libsvm_lines", "training_snapshots")


def _filled(name: str, valid: str) -> str:
    return f"""{name} AS (SELECT dataset, i, coalesce("values"[list_position(indices, i)], 0) AS v, count(*) AS n
      FROM {valid}, (SELECT DISTINCT unnest(indices) AS i FROM (SELECT indices FROM valid UNION ALL SELECT indices FROM t_valid))
      GROUP BY ALL),
{name}_lines AS (SELECT dataset, CAST(count(*) AS BIGINT) AS n_lines FROM {valid} GROUP BY dataset),
{name}_written AS (SELECT DISTINCT dataset, unnest(indices) AS i FROM {valid})"""


DATASET_DRIFT_VS_TRAINING_SQL = "WITH " + PARSED_LIBSVM + "," + _PARSED_TRAINING + ",\n" + _filled("d", "valid") + ",\n" + _filled("t", "t_valid") + """,
pairs AS (SELECT DISTINCT d_lines.dataset AS ds, t_lines.dataset AS tr, d_lines.n_lines, t_lines.n_lines AS n_training
          FROM d_lines, t_lines JOIN forest_models m ON m.dataset = t_lines.dataset),
merged AS (SELECT ds, tr, i, v, n / n_lines AS a, 0.0::DOUBLE AS b FROM pairs JOIN d ON d.dataset = ds
         UNION ALL SELECT ds, tr, i, v, 0.0::DOUBLE, n / n_training FROM pairs JOIN t ON t.dataset = tr),
steps AS (SELECT ds, tr, i, v, sum(sum(a)) OVER w AS fa, sum(sum(b)) OVER w AS fb FROM merged GROUP BY ds, tr, i, v
          WINDOW w AS (PARTITION BY ds, tr, i ORDER BY v)),
far AS (SELECT ds, tr, i, max(abs(fa - fb)) AS drift FROM steps GROUP BY ds, tr, i)
SELECT m.model_name, ds AS dataset, CAST(i AS INTEGER) AS index, n_lines, n_training AS n_training_lines, drift
FROM far JOIN pairs USING (ds, tr) JOIN forest_models m ON m.dataset = tr
WHERE EXISTS (SELECT 1 FROM d_written w WHERE w.dataset = ds AND w.i = far.i) OR EXISTS (SELECT 1 FROM t_written w WHERE w.dataset = tr AND w.i = far.i)
"""
