"""Reference SQL (DuckDB dialect) for the command-line submission jobs."""

from ordinal_forest.plans.telemetry_sql import KV

INT_OK = "(regexp_matches({v}, '\\A[+-]?[0-9]+\\z') AND TRY_CAST({v} AS HUGEINT) BETWEEN -2147483648 AND 2147483647)"


def _setting(key: str, default: int) -> str:
    v = f"m['{key}']"
    return f"CASE WHEN {INT_OK.format(v=v)} THEN CAST(TRY_CAST({v} AS HUGEINT) AS INTEGER) ELSE {default} END"


def _defaulted(key: str) -> str:
    v = f"m['{key}']"
    return f"NOT coalesce({INT_OK.format(v=v)}, false)"


RESOLVED = r"""
tok AS (SELECT j.submission_id, t.i, t.tok FROM job_args j,
          LATERAL (SELECT unnest(generate_series(1, len(j.args))) AS i, unnest(j.args) AS tok) t
        WHERE strpos(t.tok, '=') > 0),
kv AS (SELECT submission_id, i, split_part(tok, '=', 1) AS k,
              split_part(substr(tok, strpos(tok, '=') + 1), '=', 1) AS v,
              regexp_matches(substr(tok, strpos(tok, '=') + 1), '\A=*\z') AS bad FROM tok),
last AS (SELECT submission_id, k, arg_max(v, i) AS v FROM kv GROUP BY ALL),
agg AS (SELECT j.submission_id, j.user_name, j.submitted_at,
               coalesce((SELECT bool_or(bad) FROM kv WHERE kv.submission_id = j.submission_id), false) AS bad,
               coalesce((SELECT map(list(k), list(v)) FROM last WHERE last.submission_id = j.submission_id),
                        MAP {}::MAP(VARCHAR, VARCHAR)) AS m
        FROM job_args j),
res AS (SELECT submission_id, user_name, submitted_at,
          CASE WHEN bad THEN 'bad_args' ELSE 'ok' END AS status,
          CASE WHEN bad THEN []::VARCHAR[] ELSE list_filter([
              CASE WHEN coalesce(m['convertFire'], '') <> '' THEN 'convertFire' END,
              CASE WHEN coalesce(m['convertRisk'], '') <> '' THEN 'convertRisk' END,
              CASE WHEN coalesce(m['loadForest'], '') <> '' THEN 'loadForest' END,
              CASE WHEN coalesce(m['saveForest'], '') <> '' THEN 'saveForest' END], lambda x: x IS NOT NULL) END AS commands,
          CASE WHEN NOT bad THEN """ + _setting("numClasses", 6) + """ END AS num_classes,
          CASE WHEN NOT bad THEN """ + _setting("numTrees", 16) + """ END AS num_trees,
          CASE WHEN NOT bad THEN """ + _setting("maxDepth", 5) + """ END AS max_depth,
          CASE WHEN NOT bad THEN """ + _setting("maxBins", 16) + """ END AS max_bins,
          CASE WHEN NOT bad THEN (""" + " OR ".join(_defaulted(k) for k in ("numClasses", "numTrees", "maxDepth", "maxBins")) + """) END AS defaulted,
          CASE WHEN NOT bad THEN CASE WHEN coalesce(m['fileAnswer'], '') <> '' THEN m['fileAnswer'] ELSE 'fileAnswer.txt' END END AS file_answer,
          CASE WHEN NOT bad THEN m['convertFire'] END AS convert_fire,
          CASE WHEN NOT bad THEN m['convertRisk'] END AS convert_risk,
          CASE WHEN NOT bad THEN m['loadForest'] END AS load_forest,
          CASE WHEN NOT bad THEN m['data'] END AS data,
          CASE WHEN NOT bad THEN m['saveForest'] END AS save_forest,
          CASE WHEN NOT bad THEN CASE WHEN m['dataset'] IS NOT NULL THEN m['dataset']
                                      WHEN m['saveForest'] IS NOT NULL THEN '' END END AS dataset
        FROM agg)
"""

DISPATCH_JOB_ARGS_SQL = "WITH " + RESOLVED + """
SELECT submission_id, status, commands, num_classes, num_trees, max_depth, max_bins, file_answer, convert_fire,
       convert_risk, load_forest, data, save_forest, dataset FROM res
"""

JOB_ARGS_DAILY_SQL = "WITH " + RESOLVED + """,
e AS (SELECT user_name, status, CAST(timezone('UTC', submitted_at) AS DATE) AS day,
             unnest(CASE WHEN status = 'ok' AND len(commands) > 0 THEN commands ELSE [NULL]::VARCHAR[] END) AS command
      FROM res)
SELECT day, command, status, CAST(count(*) AS BIGINT) AS n_submissions, CAST(count(DISTINCT user_name) AS BIGINT) AS n_users
FROM e GROUP BY ALL
"""

JOB_ARGS_SETTINGS_COUNTS_SQL = "WITH " + RESOLVED + """
SELECT num_classes, num_trees, max_depth, max_bins, CAST(count(*) AS BIGINT) AS n_submissions,
       CAST(count(*) FILTER (WHERE defaulted) AS BIGINT) AS n_defaulted
FROM res WHERE status = 'ok' AND coalesce(save_forest, '') <> '' GROUP BY ALL
"""

SUBMISSION_OUTCOMES_SQL = "WITH " + RESOLVED + """,
runs AS (SELECT DISTINCT submission_id, user_name, submitted_at,
                CASE c WHEN 'loadForest' THEN 'predict' WHEN 'saveForest' THEN 'train' ELSE 'convert' END AS job
         FROM (SELECT *, unnest(commands) AS c FROM res WHERE status = 'ok')),
reports AS (WITH """ + KV + """ SELECT event_id, user_name, job, coalesce(sent_at, received_at) AS at, status FROM msgkv),
owned AS (SELECT p.event_id, p.job, p.at, p.status, arg_max(r.submission_id, (r.submitted_at, r.submission_id)) AS submission_id
          FROM reports p JOIN runs r ON r.user_name = p.user_name AND r.job = p.job AND r.submitted_at <= p.at GROUP BY ALL)
SELECT r.submission_id, r.job,
       CASE WHEN count(o.event_id) = 0 THEN 'unreported' WHEN bool_or(o.status = 'failed') THEN 'failed' ELSE 'reported' END AS outcome,
       count(o.event_id) AS n_reports, min(o.at) AS first_report_at
FROM runs r LEFT JOIN owned o ON o.submission_id = r.submission_id AND o.job = r.job GROUP BY r.submission_id, r.job
"""
