"""Reference SQL (DuckDB dialect) for the observation-line jobs.

Each constant computes what the job of the same name returns, over the tables
registered as views under their own names. Tests run both and compare.
"""

# Distinct lines parsed as the converter reads them: split at ';' with
# trailing empty fields dropped, last field a strict 32-bit integer target.
PARSED_LINES = r"""
d AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY landed_at) AS rn FROM obs_lines) WHERE rn = 1),
f AS (SELECT *, CASE WHEN value <> '' AND regexp_replace(value, ';+\z', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(value, ';+\z', ''), ';') END AS fields FROM d),
g AS (SELECT *, len(fields) AS nf, CASE WHEN len(fields) > 0 THEN fields[len(fields)] END AS last_tok FROM f),
h AS (SELECT *, CASE WHEN nf > 0 AND regexp_matches(last_tok, '\A[+-]?[0-9]+\z')
                      AND TRY_CAST(last_tok AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                     THEN CAST(TRY_CAST(last_tok AS HUGEINT) AS INTEGER) END AS target FROM g),
parsed AS (
  SELECT line_id, batch, kind, line_no, value, landed_at, fields, target,
         CASE WHEN nf = 0 THEN 'no_fields' WHEN target IS NULL THEN 'bad_target' ELSE 'ok' END AS status,
         CASE WHEN nf > 0 THEN CAST(nf - 1 AS INTEGER) END AS n_features,
         CASE WHEN nf > 0 THEN fields[1:nf - 1] END AS tokens
  FROM h)
"""

DECIMAL_RE = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

BAND = "CASE WHEN {t} <= 20 THEN 1 WHEN {t} <= 40 THEN 2 WHEN {t} <= 60 THEN 3 WHEN {t} <= 80 THEN 4 ELSE 5 END"

VALIDATE_OBSERVATION_LINES_SQL = "WITH " + PARSED_LINES + """
SELECT line_id, batch, kind, status, CASE WHEN status = 'ok' THEN target END AS target, n_features FROM parsed
"""

OBSERVATION_BATCH_REPORT_SQL = "WITH " + PARSED_LINES + """,
copies AS (SELECT batch, CAST(count(*) AS BIGINT) AS n_rows, min(landed_at) AS first_landed_at,
                  max(landed_at) AS last_landed_at FROM obs_lines GROUP BY batch)
SELECT p.batch, any_value(p.kind) AS kind, CAST(count(*) AS BIGINT) AS n_lines,
       any_value(c.n_rows) - CAST(count(*) AS BIGINT) AS n_redelivered,
       CAST(count(*) FILTER (WHERE status <> 'ok') AS BIGINT) AS n_bad,
       min(line_no) FILTER (WHERE status <> 'ok') AS first_bad_line_no,
       count(*) FILTER (WHERE status <> 'ok') = 0 AS accepted,
       min(n_features) FILTER (WHERE status = 'ok') AS min_features,
       max(n_features) FILTER (WHERE status = 'ok') AS max_features,
       any_value(c.first_landed_at) AS first_landed_at, any_value(c.last_landed_at) AS last_landed_at
FROM parsed p JOIN copies c USING (batch) GROUP BY p.batch
"""

BAND_COUNTS_BY_BATCH_SQL = "WITH " + PARSED_LINES + """,
b AS (SELECT batch, """ + BAND.format(t="target") + """ AS band FROM parsed WHERE kind = 'fire' AND status = 'ok'),
c AS (SELECT batch, band, CAST(count(*) AS BIGINT) AS n_lines FROM b GROUP BY ALL)
SELECT batch, band, n_lines, n_lines / sum(n_lines) OVER (PARTITION BY batch) AS share FROM c
"""

FIRE_SCORE_HISTOGRAM_SQL = "WITH " + PARSED_LINES + """
SELECT target AS score, """ + BAND.format(t="target") + """ AS band, CAST(count(*) AS BIGINT) AS n_lines
FROM parsed WHERE kind = 'fire' AND status = 'ok' GROUP BY target
"""

DUPLICATE_OBSERVATION_LINES_SQL = "WITH " + PARSED_LINES + """
SELECT batch, value, CAST(count(*) AS BIGINT) AS n_lines, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM parsed GROUP BY batch, value HAVING count(*) >= 2
"""

OBSERVATION_FEATURE_VECTORS_SQL = "WITH " + PARSED_LINES + """
SELECT line_id, batch, kind,
       CAST(CASE WHEN kind = 'fire' THEN """ + BAND.format(t="target") + """ WHEN kind = 'risk' THEN target END AS DOUBLE)
         AS label,
       list_transform(tokens, lambda x: CAST(x AS DOUBLE)) AS features
FROM parsed
WHERE status = 'ok' AND list_bool_and(list_transform(tokens, lambda x: regexp_matches(x, '""" + DECIMAL_RE + """')))
   IS NOT FALSE
"""

_CONVERT = "WITH " + PARSED_LINES + """,
k AS (SELECT * FROM parsed WHERE kind = '{kind}'),
bad AS (SELECT DISTINCT batch FROM k WHERE status <> 'ok')
SELECT line_id, batch, line_no,
       concat_ws(' ', CAST({label} AS VARCHAR),
                 array_to_string(list_transform(tokens, lambda x, i: CAST(i AS VARCHAR) || ':' || x), ' ')) AS line
FROM k WHERE batch NOT IN (SELECT batch FROM bad)
"""
CONVERT_FIRE_BATCHES_SQL = _CONVERT.format(kind="fire", label=BAND.format(t="target"))
CONVERT_RISK_BATCHES_SQL = _CONVERT.format(kind="risk", label="target")

FEATURE_TOKEN_PROFILE_SQL = "WITH " + PARSED_LINES + """,
t AS (SELECT kind, unnest(tokens) AS tok, unnest(generate_series(1, len(tokens))) AS position
      FROM parsed WHERE status = 'ok' AND len(tokens) > 0),
n AS (SELECT *, CASE WHEN regexp_matches(tok, '""" + DECIMAL_RE + """') THEN CAST(tok AS DOUBLE) END AS num FROM t)
SELECT kind, CAST(position AS INTEGER) AS position, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE tok = '') AS BIGINT) AS n_empty,
       CAST(count(*) FILTER (WHERE tok <> '' AND num IS NULL) AS BIGINT) AS n_non_numeric,
       min(num) AS min_value, max(num) AS max_value, avg(num) AS mean_value
FROM n GROUP BY kind, position
"""

FREQUENT_LINES_TOPK_SQL = "WITH " + PARSED_LINES + """,
c AS (SELECT value, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT batch) AS BIGINT) AS n_batches
      FROM parsed GROUP BY value)
SELECT CAST(row_number() OVER (ORDER BY n_lines DESC, value) AS INTEGER) AS rank, value, n_lines, n_batches
FROM c QUALIFY rank <= 20
"""

BATCH_BAND_DRIFT_SQL = "WITH " + PARSED_LINES + """,
b AS (SELECT batch, """ + BAND.format(t="target") + """ AS band FROM parsed WHERE kind = 'fire' AND status = 'ok'),
bands AS (SELECT unnest([1, 2, 3, 4, 5]) AS band),
batches AS (SELECT batch, count(*) AS n FROM b GROUP BY batch),
grid AS (SELECT batch, band, n FROM batches CROSS JOIN bands),
cnt AS (SELECT batch, band, count(*) AS c FROM b GROUP BY ALL),
q AS (SELECT band, count(*) / (SELECT count(*) FROM b) AS q FROM b GROUP BY band)
SELECT g.batch, CAST(any_value(g.n) AS BIGINT) AS n_lines,
       0.5 * sum(abs(coalesce(c.c, 0) / g.n - coalesce(q.q, 0))) AS drift
FROM grid g LEFT JOIN cnt c USING (batch, band) LEFT JOIN q USING (band) GROUP BY g.batch
"""

FEATURE_COUNT_DISTRIBUTION_SQL = "WITH " + PARSED_LINES + """
SELECT kind, n_features, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT batch) AS BIGINT) AS n_batches
FROM parsed WHERE status = 'ok' GROUP BY kind, n_features
"""

LANDING_DELAY_REPORT_SQL = "WITH " + PARSED_LINES + """,
fl AS (SELECT batch, min(landed_at) AS first_landed_at FROM parsed GROUP BY batch)
SELECT batch, first_landed_at, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(first_landed_at) >= 86400000000) AS BIGINT) AS n_late,
       CAST(floor(max(epoch_us(landed_at) - epoch_us(first_landed_at)) / 3600000000) AS BIGINT) AS max_delay_hours
FROM parsed JOIN fl USING (batch) GROUP BY batch, first_landed_at
"""
