"""Reference SQL (DuckDB dialect) for the scoring-request jobs."""

from ordinal_forest.plans.observations_sql import DECIMAL_RE
from ordinal_forest.plans.scoring_sql import forest_walk

# One row per request with its parse, the model width and the status.
REQUEST_STATUS = r"""
r00 AS (SELECT request_id,
               arg_min(struct_pack(m := model_name, c := client, d := data, q := requested_at), received_at) AS f,
               min(received_at) AS first_received_at, max(received_at) AS last_received_at,
               CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT received_at) AS BIGINT) AS n_arrivals
        FROM score_requests GROUP BY request_id),
r0 AS (SELECT request_id, f.m AS model_name, f.c AS client, f.d AS data, f.q AS requested_at,
              first_received_at, last_received_at, n_rows, n_arrivals FROM r00),
r1 AS (SELECT *, CASE WHEN data IS NULL OR data = '' THEN NULL
                      WHEN regexp_replace(data, ',+\z', '') = '' THEN []::VARCHAR[]
                      ELSE list_transform(string_split(regexp_replace(data, ',+\z', ''), ','),
                                          lambda f: regexp_replace(f, '\A\s+|\s+\z', '', 'g')) END AS f
       FROM r0),
r2 AS (SELECT *, f IS NOT NULL AND coalesce(list_bool_and(list_transform(f, lambda x: regexp_matches(x, '""" + DECIMAL_RE + r"""'))), true) AS parsed
       FROM r1),
widths AS (SELECT m.model_name, CAST(max(n.split.feature) + 1 AS INTEGER) AS width
           FROM (SELECT DISTINCT model_name FROM forest_models) m LEFT JOIN forest_nodes n USING (model_name)
           GROUP BY m.model_name),
st AS (SELECT r2.*, w.width, CAST(len(f) AS INTEGER) AS n_values,
              CASE WHEN parsed THEN list_transform(f, lambda x: CAST(x AS DOUBLE)) END AS "values",
              CASE WHEN w.model_name IS NULL THEN 'unknown_model' WHEN NOT parsed THEN 'bad_number'
                   WHEN len(f) < coalesce(w.width, 0) THEN 'too_short' ELSE 'ok' END AS status
       FROM r2 LEFT JOIN widths w USING (model_name))
"""

ANSWERED = "WITH " + REQUEST_STATUS + """,
rows AS (SELECT request_id AS row_id, model_name, "values" AS x FROM st WHERE status = 'ok'),
""" + forest_walk("true", "rows") + """,
answered AS (SELECT st.*, p.prediction FROM st LEFT JOIN pred p ON p.row_id = st.request_id AND st.status = 'ok')
"""

SCORE_REQUEST_TABLE_SQL = ANSWERED + "SELECT request_id, model_name, status, prediction FROM answered"

EXPORT_ANSWER_LINES_SQL = ANSWERED + """
SELECT request_id, client, printf('%.1f', prediction) AS line FROM answered WHERE status = 'ok'
"""

PARSE_SCORE_REQUESTS_SQL = "WITH " + REQUEST_STATUS + """
SELECT request_id, model_name, "values", n_values, width, status FROM st
"""

REQUEST_STATUS_DAILY_SQL = "WITH " + REQUEST_STATUS + """
SELECT CAST(timezone('UTC', first_received_at) AS DATE) AS day, model_name, status,
       CAST(count(*) AS BIGINT) AS n_requests, CAST(sum(n_rows) AS BIGINT) AS n_rows
FROM st GROUP BY ALL
"""

PREDICTION_DISTRIBUTION_DAILY_SQL = ANSWERED + """,
c AS (SELECT CAST(timezone('UTC', first_received_at) AS DATE) AS day, model_name, prediction,
             CAST(count(*) AS BIGINT) AS n_requests FROM answered WHERE status = 'ok' GROUP BY ALL)
SELECT day, model_name, prediction, n_requests, n_requests / sum(n_requests) OVER (PARTITION BY day, model_name) AS share
FROM c
"""

TOP_CLIENTS_BY_MODEL_SQL = "WITH " + REQUEST_STATUS + """,
c AS (SELECT model_name, client, CAST(count(*) AS BIGINT) AS n_requests FROM st WHERE client IS NOT NULL GROUP BY ALL)
SELECT model_name, client, n_requests,
       CAST(row_number() OVER (PARTITION BY model_name ORDER BY n_requests DESC, client) AS INTEGER) AS rank
FROM c QUALIFY rank <= 10
"""

REQUEST_RETRY_REPORT_SQL = "WITH " + REQUEST_STATUS + """
SELECT request_id, model_name, n_rows, n_arrivals - 1 AS n_retries, first_received_at, last_received_at
FROM st WHERE n_rows >= 2
"""

LATE_REQUESTS_SQL = "WITH " + REQUEST_STATUS + """
SELECT request_id, model_name, requested_at, first_received_at,
       CAST(floor((epoch_us(first_received_at) - epoch_us(requested_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM st WHERE epoch_us(first_received_at) - epoch_us(requested_at) > 3600000000
"""

REQUEST_FEATURE_RANGES_SQL = "WITH " + REQUEST_STATUS + """,
e AS (SELECT model_name, unnest("values") AS v, unnest(generate_series(0, len("values") - 1)) AS position
      FROM st WHERE parsed AND len("values") > 0)
SELECT model_name, CAST(position AS INTEGER) AS position, CAST(count(*) AS BIGINT) AS n_values,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM e GROUP BY model_name, position
"""

ANSWERS_PER_CLIENT_DAILY_SQL = "WITH " + REQUEST_STATUS + """
SELECT CAST(timezone('UTC', first_received_at) AS DATE) AS day, client, CAST(count(*) AS BIGINT) AS n_requests,
       CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS n_answered,
       CAST(count(*) FILTER (WHERE status <> 'ok') AS BIGINT) AS n_refused
FROM st GROUP BY ALL
"""

REQUESTS_VS_FOREST_THRESHOLDS_SQL = ANSWERED + """,
tests AS (SELECT w.model_name, n.split.feature AS feature,
                 coalesce(r.x[n.split.feature + 1], 0) <= n.split.threshold AS le
          FROM walk w JOIN nodes n USING (model_name, tree_id, node_id) JOIN rows r ON r.row_id = w.row_id
          WHERE n.follow)
SELECT model_name, feature, CAST(count(*) AS BIGINT) AS n_tests, CAST(count(*) FILTER (WHERE le) AS BIGINT) AS n_left,
       count(*) FILTER (WHERE le) / count(*) AS left_share
FROM tests GROUP BY ALL
"""
