"""Reference SQL (DuckDB dialect) for the telemetry jobs."""

from ordinal_forest.plans.observations_sql import DECIMAL_RE

ESC = "replace(replace(replace(replace({c}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '\"', '&quot;')"
UTC_DAY = "CAST(timezone('UTC', {c}) AS DATE)"

# key=value lines of msg, first occurrence of a key winning
KV = r"""
kv0 AS (SELECT e.*, unnest(CASE WHEN msg IS NULL THEN [NULL]
                               ELSE list_transform(generate_series(1, len(string_split(msg, chr(10)))),
                                                   lambda i: struct_pack(i := i, ln := string_split(msg, chr(10))[i])) END)
                   AS p FROM log_events e),
kv1 AS (SELECT event_id, p.i AS i, split_part(p.ln, '=', 1) AS k, substr(p.ln, strpos(p.ln, '=') + 1) AS v
        FROM kv0 WHERE p.ln IS NOT NULL AND strpos(p.ln, '=') > 0),
kv AS (SELECT event_id, k, first(v ORDER BY i) AS v FROM kv1 GROUP BY event_id, k),
msgkv AS (SELECT e.*, (SELECT v FROM kv WHERE kv.event_id = e.event_id AND k = 'job') AS job,
                 (SELECT v FROM kv WHERE kv.event_id = e.event_id AND k = 'status') AS status,
                 (SELECT v FROM kv WHERE kv.event_id = e.event_id AND k = 'reason') AS reason,
                 (SELECT v FROM kv WHERE kv.event_id = e.event_id AND k = 'model') AS model,
                 (SELECT v FROM kv WHERE kv.event_id = e.event_id AND k = 'dataset') AS dataset,
                 (SELECT v FROM kv WHERE kv.event_id = e.event_id AND k = 'total_error') AS te,
                 (SELECT v FROM kv WHERE kv.event_id = e.event_id AND k = 'within_one_error') AS we
          FROM log_events e WHERE msg IS NOT NULL)
"""

LINES = """
kept AS (SELECT event_id, """ + ESC.format(c="user_name") + """ AS "user", remote_addr AS addr,
                """ + UTC_DAY.format(c="received_at") + """ AS day, received_at,
                strftime(timezone('UTC', received_at), '%-H:%M:%S') || '-> ' || """ + ESC.format(c="msg") + """ AS line
         FROM log_events WHERE user_name IS NOT NULL AND msg IS NOT NULL)
"""

RECEIVE_LOG_EVENTS_SQL = "WITH " + LINES + 'SELECT event_id, "user", addr, day, line FROM kept'

LOG_FILE_INVENTORY_SQL = "WITH " + LINES + """
SELECT "user", addr, day, CAST(count(*) AS BIGINT) AS n_lines, CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS n_bytes,
       min(received_at) AS first_at, max(received_at) AS last_at
FROM kept GROUP BY ALL
"""

USER_ACTIVITY_DAILY_SQL = """
SELECT user_name, """ + UTC_DAY.format(c="received_at") + """ AS day, CAST(count(*) AS BIGINT) AS n_events,
       CAST(count(DISTINCT remote_addr) AS BIGINT) AS n_addrs,
       CAST(count(*) FILTER (WHERE msg IS NULL) AS BIGINT) AS n_null_msg
FROM log_events WHERE user_name IS NOT NULL GROUP BY ALL
"""

TELEMETRY_RUN_REPORT_SQL = "WITH " + KV + """
SELECT event_id, user_name, received_at, model, dataset, CAST(te AS DOUBLE) AS total_error,
       CAST(we AS DOUBLE) AS within_one_error
FROM msgkv WHERE job = 'train' AND regexp_matches(te, '""" + DECIMAL_RE + """')
   AND regexp_matches(we, '""" + DECIMAL_RE + """')
"""

TELEMETRY_JOB_COUNTS_SQL = "WITH " + KV + """
SELECT """ + UTC_DAY.format(c="received_at") + """ AS day, job, status, CAST(count(*) AS BIGINT) AS n_events,
       CAST(count(DISTINCT user_name) AS BIGINT) AS n_users
FROM msgkv GROUP BY ALL
"""

DROPPED_LOG_EVENTS_SQL = """
SELECT """ + UTC_DAY.format(c="received_at") + """ AS day, CAST(count(*) AS BIGINT) AS n_events,
       CAST(count(*) FILTER (WHERE user_name IS NULL) AS BIGINT) AS n_null_user,
       CAST(count(*) FILTER (WHERE msg IS NULL) AS BIGINT) AS n_null_msg,
       CAST(count(*) FILTER (WHERE user_name IS NULL OR msg IS NULL) AS BIGINT) AS n_dropped,
       CAST(count(*) FILTER (WHERE user_name IS NOT NULL AND msg IS NOT NULL AND (user_name = '' OR msg = ''))
            AS BIGINT) AS n_empty_kept
FROM log_events GROUP BY ALL
"""

LATE_LOG_EVENTS_SQL = """
SELECT event_id, user_name, sent_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(sent_at)) / 1000000) AS BIGINT) AS lag_seconds,
       """ + UTC_DAY.format(c="sent_at") + """ AS sent_day, """ + UTC_DAY.format(c="received_at") + """ AS log_day
FROM log_events WHERE sent_at IS NOT NULL AND epoch_us(received_at) - epoch_us(sent_at) > 21600000000
"""

USER_MULTI_ADDRESS_SQL = """
SELECT user_name, CAST(count(DISTINCT remote_addr) AS BIGINT) AS n_addrs,
       list_sort(list_distinct(list(remote_addr))) AS addrs, CAST(count(*) AS BIGINT) AS n_events
FROM log_events WHERE user_name IS NOT NULL GROUP BY user_name HAVING count(DISTINCT remote_addr) >= 2
"""

FAILURE_REASONS_SQL = "WITH " + KV + r"""
SELECT job, regexp_replace(regexp_replace(reason, '[0-9]+', '#', 'g'), '\A\s+|\s+\z', '', 'g') AS reason,
       CAST(count(*) AS BIGINT) AS n_events, CAST(count(DISTINCT user_name) AS BIGINT) AS n_users,
       min(received_at) AS first_at, max(received_at) AS last_at
FROM msgkv WHERE status = 'failed' GROUP BY ALL
"""

RUN_REPORTS_VS_MODEL_CATALOG_SQL = "WITH " + KV + """,
runs AS (SELECT dataset, CAST(te AS DOUBLE) AS total_error, received_at FROM msgkv
         WHERE job = 'train' AND regexp_matches(te, '""" + DECIMAL_RE + """')
           AND regexp_matches(we, '""" + DECIMAL_RE + """') AND dataset IS NOT NULL)
SELECT m.model_name, m.dataset, CAST(count(*) AS BIGINT) AS n_runs, min(total_error) AS min_total_error,
       max(total_error) AS max_total_error, max(received_at) AS last_run_at
FROM forest_models m JOIN runs r ON r.dataset = m.dataset GROUP BY m.model_name, m.dataset
"""

READ_LOG_FILES_SQL = "WITH " + LINES + """,
named AS (SELECT k."user" || '_' || k.addr || '_' || strftime(k.day, '%Y-%m-%d') || '.txt' AS file, e.*
          FROM kept k JOIN log_events e USING (event_id))
SELECT file, row_number() OVER (PARTITION BY file ORDER BY received_at, event_id) AS record_no, user_name, remote_addr AS addr,
       date_trunc('second', received_at) AS logged_at, msg
FROM named
"""
