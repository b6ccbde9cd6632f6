"""Reference SQL (DuckDB dialect) for refreshed and repaired observation files."""

from ordinal_forest.plans.observations_sql import BAND, DECIMAL_RE, PARSED_LINES

REFRESH_CONVERTED_FILES_SQL = "WITH " + PARSED_LINES + """,
w AS (SELECT batch, status, greatest(0, CAST(floor((epoch_us(landed_at) - epoch_us(TIMESTAMPTZ '2026-04-08 00:00:00+00')) / 604800000000) AS BIGINT) + 1) AS week
      FROM parsed),
runs AS (SELECT batch, week, sum(count(*)) OVER (PARTITION BY batch ORDER BY week) AS n,
                sum(count(*) FILTER (WHERE status <> 'ok')) OVER (PARTITION BY batch ORDER BY week) = 0 AS good
         FROM w GROUP BY batch, week),
s AS (SELECT *, coalesce(lag(good) OVER (PARTITION BY batch ORDER BY week), false) AS held FROM runs)
SELECT TIMESTAMPTZ '2026-04-08 00:00:00+00' + week * INTERVAL 7 DAY AS run_at, batch,
       CASE WHEN good AND held THEN 'replaced' WHEN good THEN 'added' WHEN held THEN 'withdrawn' ELSE 'rejected' END AS action,
       CAST(CASE WHEN good THEN n ELSE 0 END AS BIGINT) AS n_lines
FROM s
"""

_INT = r"\A[+-]?[0-9]+\z"


def _sound(f: str) -> str:
    return f"""(len({f}) > 0 AND regexp_matches({f}[len({f})], '{_INT}') AND TRY_CAST({f}[len({f})] AS HUGEINT) BETWEEN -2147483648 AND 2147483647
        AND coalesce(list_bool_and(list_transform({f}[1:len({f}) - 1], lambda x: regexp_matches(x, '{DECIMAL_RE}'))), true))"""


REPAIR_OBSERVATION_FILES_SQL = "WITH " + PARSED_LINES + r""",
trimmed AS (SELECT *, list_transform(fields, lambda f: regexp_replace(regexp_replace(regexp_replace(f, '\A[ \t\r\n]+|[ \t\r\n]+\z', '', 'g'),
                     '([0-9]),([0-9])', '\1.\2', 'g'), '([0-9]),([0-9])', '\1.\2', 'g')) AS p FROM parsed),
mended AS (SELECT *, CASE WHEN len(p) = 0 THEN p ELSE list_append(p[1:len(p) - 1], regexp_replace(p[len(p)], '\A([+-]?[0-9]+)\.0+\z', '\1')) END AS m FROM trimmed),
judged AS (SELECT *, CASE WHEN """ + _sound("fields") + " THEN 'sound' WHEN " + _sound("m") + """ THEN 'repaired' ELSE 'lost' END AS verdict FROM mended),
picked AS (SELECT *, CASE verdict WHEN 'sound' THEN fields WHEN 'repaired' THEN m END AS f FROM judged),
aimed AS (SELECT *, CAST(CAST(f[len(f)] AS HUGEINT) AS INTEGER) AS t FROM picked)
SELECT line_id, batch, verdict AS status,
       CASE WHEN verdict <> 'lost' THEN array_to_string(list_prepend(CAST(CASE WHEN kind = 'fire' THEN """ + BAND.format(t="t") + """ ELSE t END AS VARCHAR),
            list_transform(f[1:len(f) - 1], lambda x, i: i || ':' || x)), ' ') END AS line
FROM aimed
"""
