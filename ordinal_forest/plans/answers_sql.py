"""Reference SQL (DuckDB dialect) for the jobs over written answers."""

from ordinal_forest.plans.requests_sql import ANSWERED, REQUEST_STATUS

AUDIT_WRITTEN_ANSWERS_SQL = "WITH " + REQUEST_STATUS + """,
w AS (SELECT request_id, CAST(count(*) AS BIGINT) AS n FROM answer_writes GROUP BY request_id)
SELECT coalesce(st.request_id, w.request_id) AS request_id, st.status, coalesce(n, 0) AS n_answers,
       CASE WHEN st.status IS NULL THEN 'stray' WHEN st.status = 'ok' AND n IS NULL THEN 'missing'
            WHEN st.status = 'ok' AND n > 1 THEN 'repeated' WHEN st.status <> 'ok' AND n > 0 THEN 'unexpected'
            ELSE 'right' END AS verdict
FROM st FULL JOIN w ON w.request_id = st.request_id
"""

ANSWERS_LATENCY_DAILY_SQL = """
WITH r AS (SELECT request_id, arg_min(struct_pack(c := client), received_at).c AS client, min(received_at) AS first_at
           FROM score_requests GROUP BY request_id),
w AS (SELECT request_id, min(written_at) AS written_at FROM answer_writes GROUP BY request_id),
t AS (SELECT CAST(timezone('UTC', first_at) AS DATE) AS day, client, epoch_us(written_at) - epoch_us(first_at) AS us
      FROM r LEFT JOIN w USING (request_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day, client ORDER BY us NULLS LAST) AS i,
                  count(us) OVER (PARTITION BY day, client) AS n FROM t)
SELECT day, client, CAST(count(*) AS BIGINT) AS n_requests, CAST(count(us) AS BIGINT) AS n_answered,
       avg(us) / 1e6 AS mean_seconds, min(us) FILTER (WHERE 2 * i >= n) / 1e6 AS median_seconds,
       min(us) FILTER (WHERE 100 * i >= 95 * n) / 1e6 AS p95_seconds, max(us) / 1e6 AS max_seconds
FROM ranked GROUP BY day, client
"""

HIGH_HAZARD_EPISODES_SQL = ANSWERED + """,
c AS (SELECT client, requested_at, a.request_id, prediction = 5 AS high
      FROM answered a JOIN (SELECT DISTINCT model_name FROM forest_models WHERE num_classes = 6) USING (model_name)
      WHERE status = 'ok' AND prediction IS NOT NULL AND client IS NOT NULL),
g AS (SELECT *, row_number() OVER (PARTITION BY client ORDER BY requested_at, request_id)
              - row_number() OVER (PARTITION BY client, high ORDER BY requested_at, request_id) AS run FROM c)
SELECT first(request_id ORDER BY requested_at, request_id) AS first_request_id, client, min(requested_at) AS started_at,
       max(requested_at) AS ended_at, CAST(count(*) AS BIGINT) AS n_requests
FROM g WHERE high GROUP BY client, run
"""

ANSWER_BACKLOG_HOURLY_SQL = """
WITH r AS (SELECT request_id, min(received_at) AS a FROM score_requests GROUP BY ALL),
w AS (SELECT request_id, min(written_at) AS b FROM answer_writes GROUP BY ALL),
s AS (SELECT epoch_us(a) AS a, epoch_us(b) AS b FROM r JOIN w USING (request_id) WHERE b > a),
hours AS (SELECT DISTINCT unnest([a // 3600000000, b // 3600000000]) AS h FROM s),
moments AS (SELECT a AS t, 1 AS d FROM s UNION ALL SELECT b, -1 FROM s UNION ALL SELECT h * 3600000000, 0 FROM hours),
waiting AS (SELECT t, sum(sum(d)) OVER (ORDER BY t) AS n FROM moments GROUP BY t),
peaks AS (SELECT t // 3600000000 AS h, max(n) AS n FROM waiting GROUP BY ALL)
SELECT make_timestamptz(h * 3600000000) AS hour,
       (SELECT count(*) FROM s WHERE a // 3600000000 = h) AS n_arrived,
       (SELECT count(*) FROM s WHERE b // 3600000000 = h) AS n_answered,
       (SELECT count(*) FROM s WHERE a < h * 3600000000 AND b >= h * 3600000000) AS waiting_before,
       CAST(n AS BIGINT) AS max_waiting
FROM peaks
"""
