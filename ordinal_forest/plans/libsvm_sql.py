"""Reference SQL (DuckDB dialect) for the LibSVM jobs."""

from ordinal_forest.plans.observations_sql import DECIMAL_RE

PAIR_RE = r"\A[0-9]+:" + DECIMAL_RE[2:]

# Every line parsed: skipped (blank, spaces, '#'), bad, or ok with label,
# indices and values.
PARSED_LIBSVM = r"""
l0 AS (SELECT *, regexp_matches(value, '\A *\z') OR regexp_matches(value, '\A *#') AS skip,
              regexp_split_to_array(regexp_replace(value, '\A +| +\z', '', 'g'), ' +') AS items
       FROM libsvm_lines),
l1 AS (SELECT *, items[2:] AS pairs, items[1] AS label_tok FROM l0),
l2 AS (SELECT *,
         NOT skip AND regexp_matches(label_tok, '""" + DECIMAL_RE + r"""')
           AND coalesce(list_bool_and(list_transform(pairs, lambda p: regexp_matches(p, '""" + PAIR_RE + r"""'))), true)
           AS shape_ok,
         list_transform(pairs, lambda p: TRY_CAST(split_part(p, ':', 1) AS INTEGER)) AS idx,
         list_transform(pairs, lambda p: TRY_CAST(substr(p, strpos(p, ':') + 1) AS DOUBLE)) AS vals
       FROM l1),
l3 AS (SELECT *, shape_ok
         AND coalesce(list_bool_and(list_transform(idx, lambda i: i IS NOT NULL AND i >= 1)), true)
         AND (len(idx) < 2 OR list_bool_and(list_transform(generate_series(2, len(idx)),
                                                           lambda j: idx[j] > idx[j - 1]))) AS ok
       FROM l2),
lib AS (SELECT line_id, dataset, line_no, value,
          CASE WHEN skip THEN 'skipped' WHEN ok THEN 'ok' ELSE 'bad' END AS status,
          CASE WHEN ok AND NOT skip THEN CAST(label_tok AS DOUBLE) END AS label,
          CASE WHEN ok AND NOT skip THEN idx END AS indices,
          CASE WHEN ok AND NOT skip THEN vals END AS "values"
        FROM l3),
valid AS (SELECT * FROM lib WHERE status = 'ok')
"""

PARSE_LIBSVM_LINES_SQL = "WITH " + PARSED_LIBSVM + """
SELECT line_id, dataset, line_no, status, label, indices, "values" FROM lib
"""

LIBSVM_DATASET_PROFILE_SQL = "WITH " + PARSED_LIBSVM + """
SELECT dataset, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE status = 'skipped') AS BIGINT) AS n_skipped,
       CAST(count(*) FILTER (WHERE status = 'bad') AS BIGINT) AS n_bad,
       CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS n_ok,
       CAST(max(list_max(indices)) AS INTEGER) AS width,
       min(label) AS min_label, max(label) AS max_label,
       CAST(count(DISTINCT label) AS BIGINT) AS n_labels,
       CAST(coalesce(sum(len(list_filter("values", lambda v: v = 0))), 0) AS BIGINT) AS n_explicit_zeros
FROM lib GROUP BY dataset
"""

LIBSVM_LABEL_COUNTS_SQL = "WITH " + PARSED_LIBSVM + """,
c AS (SELECT dataset, label, CAST(count(*) AS BIGINT) AS n_lines FROM valid GROUP BY ALL)
SELECT dataset, label, n_lines, n_lines / sum(n_lines) OVER (PARTITION BY dataset) AS share FROM c
"""

LIBSVM_FEATURE_STATS_SQL = "WITH " + PARSED_LIBSVM + """,
e AS (SELECT dataset, unnest(indices) AS idx, unnest("values") AS v FROM valid)
SELECT dataset, idx AS "index", CAST(count(*) AS BIGINT) AS n_written,
       CAST(count(*) FILTER (WHERE v = 0) AS BIGINT) AS n_zero,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM e GROUP BY dataset, idx
"""

LIBSVM_DUPLICATE_ROWS_SQL = "WITH " + PARSED_LIBSVM + """,
k AS (SELECT dataset, line_no, label,
             list_filter(list_zip(indices, "values"), lambda e: e[2] <> 0) AS nz FROM valid),
k2 AS (SELECT dataset, line_no, label, list_transform(nz, lambda e: e[1]) AS ni,
              list_transform(nz, lambda e: e[2] + 0.0) AS nv FROM k)
SELECT dataset, min(line_no) AS first_line_no, CAST(count(*) AS BIGINT) AS n_lines
FROM k2 GROUP BY dataset, label, ni, nv HAVING count(*) >= 2
"""
