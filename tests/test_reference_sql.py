"""Every job with an exact answer agrees with its reference SQL run by DuckDB.

Runs on the smallest scale and on the copy of the tables with nulls, repeated
rows and repeated keys.
"""

import importlib
import os

import pytest

from ordinal_forest.plans.oracle_check import compare, run_sql

MODULES = ["observations", "libsvm", "scoring", "requests", "telemetry", "jobargs", "forests", "answers", "drift", "refresh", "renewal"]


def _cases():
    out = []
    for m in MODULES:
        sql_mod = importlib.import_module(f"ordinal_forest.plans.{m}_sql")
        for const in sorted(dir(sql_mod)):
            if const.endswith("_SQL") and not const.startswith("_"):
                out.append((m, const[:-4].lower(), const))
    return out


CASES = _cases()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name,const", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, scale, module, name, const):
    base = f"{data_root}/{scale}"
    if not os.path.isdir(base):
        pytest.skip(f"{base} missing")
    job = getattr(importlib.import_module(f"ordinal_forest.plans.{module}"), name)
    sql = getattr(importlib.import_module(f"ordinal_forest.plans.{module}_sql"), const)
    df = job(spark, base)
    cols, rows = run_sql(base, sql)
    diffs = compare(df.collect(), df.columns, rows, cols)
    assert not diffs, "\n".join(diffs)
