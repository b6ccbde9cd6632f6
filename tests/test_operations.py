"""Keeping files current, auditing answers, alarms and drift, against hand-computed answers on rows made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ordinal_forest.operators.quantiles import exact_quantiles
from ordinal_forest.plans import answers, drift, refresh
from ordinal_forest.operators.observations import class_of, parse_observations
from ordinal_forest.sources.tables import new_output_path


def at(day, hour=0, second=0):
    return dt.datetime(2026, 5, day, hour, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)


def test_store_holds_current_outputs_only(spark):
    rows = [
        ("a/x.csv", 1, "1;2;15", at(1)), ("b/x.csv", 1, "5;95", at(1)), ("c.csv", 1, "5;95", at(1)), ("d.csv", 1, "5;NA", at(1)),
        ("a/x.csv", 2, "3;;30", at(3)), ("c.csv", 2, "oops", at(3)), ("d.csv", 2, "7;10", at(3)), ("e.csv", 1, "8;61", at(3)),
    ]
    lines = spark.createDataFrame([("fire", *r) for r in rows], "kind string, batch string, line_no int, value string, landed_at timestamp")
    parsed = parse_observations(lines).withColumn("label", class_of())
    store = new_output_path(spark, "store")

    def run(since, until):
        done = {tuple(r) for r in refresh.refresh_store(parsed, store, since, until).collect()}
        return done, {(r.batch, r.value) for r in refresh.read_store(spark, store).collect()}, {r.batch: r.run for r in refresh.read_manifest(spark, store).collect()}

    assert refresh.read_store(spark, store).count() == 0
    done, held, first = run(None, at(2))
    assert done == {("a/x.csv", "added", 1), ("b/x.csv", "added", 1), ("c.csv", "added", 1), ("d.csv", "rejected", 0)}
    assert held == {("a/x.csv", "1 1:1 2:2"), ("b/x.csv", "5 1:5"), ("c.csv", "5 1:5")}
    done, held, second = run(at(2), at(4))
    assert done == {("a/x.csv", "replaced", 2), ("c.csv", "withdrawn", 0), ("d.csv", "rejected", 0), ("e.csv", "added", 1)}
    assert held == {("a/x.csv", "1 1:1 2:2"), ("a/x.csv", "2 1:3 2:"), ("b/x.csv", "5 1:5"), ("e.csv", "4 1:8")}
    assert second["b/x.csv"] == first["b/x.csv"] != second["a/x.csv"], "an unchanged file is not written again"


def test_each_repair_and_their_order(spark):
    cases = {
        "1;2;15": ("sound", "1 1:1 2:2"), "1; 2\t;15": ("repaired", "1 1:1 2:2"), "1,5;15": ("repaired", "1 1:1.5"), "1;20.0": ("repaired", "1 1:1"),
        " 1 ; 20,0\r": ("repaired", "1 1:1"),  # only trimming, then points, then the fraction of zeros saves this one
        "1;20.5": ("lost", None), "1;;15": ("lost", None), "": ("lost", None), ";;": ("lost", None), "1;2147483648": ("lost", None), "+07": ("sound", "1"),
    }
    df = spark.createDataFrame([("fire", v) for v in cases], "kind string, value string")
    assert {r.value: (r.status, r.line) for r in refresh.repair_lines(df).collect()} == cases


def test_runs_join_across_slices(spark):
    marks = {"busy": "1101111110110010", "high": "1111", "low": "000", "ends": "0110"}
    rows = [(client, at(1, 0, 10 * i), 100 * n + i, mark == "1") for n, (client, run) in enumerate(marks.items()) for i, mark in enumerate(run)]
    wanted = set()
    for n, (client, run) in enumerate(marks.items()):
        begin = None
        for i, mark in enumerate(run + "0"):
            if mark == "1":
                begin = i if begin is None else begin
            elif begin is not None:
                wanted.add((100 * n + begin, client, 10 * begin, 10 * (i - 1), i - begin))
                begin = None
    df = spark.createDataFrame(rows, "client string, requested_at timestamp, request_id long, high boolean")
    start = F.unix_seconds(F.lit(at(1)))
    for seconds in (10, 20, 30, 3600):
        found = answers.runs_of(df, "high", seconds).select(
            "first_request_id", "client", F.unix_seconds("started_at") - start, F.unix_seconds("ended_at") - start, "n_requests")
        assert {tuple(r) for r in found.collect()} == wanted, seconds


def test_quantiles_are_exact(spark):
    rng = random.Random(3)
    groups = {"wide": [rng.randrange(-10**9, 10**12) for _ in range(501)], "equal": [7] * 40, "one": [-3], "two": [1 << 40, -(1 << 40)]}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs] + [("one", None), ("none", None)], "g string, v long")
    found = {r.g: (r.low, r.median, r.high) for r in exact_quantiles(df, ["g"], "v", {"low": 1, "median": 50, "high": 95}).collect()}
    assert found == {g: tuple(sorted(vs)[-(-len(vs) * p // 100) - 1] for p in (1, 50, 95)) for g, vs in groups.items()}


def test_every_verdict_on_written_answers(spark, small):
    base = new_output_path(spark, "audited")
    for table in ("forest_models", "forest_nodes"):
        spark.read.parquet(f"{small}/{table}.parquet").where("model_name = 'fire_default_v1'").write.parquet(f"{base}/{table}.parquet")
    full = ",".join(["1"] * 12)
    requests = [(1, full), (2, full), (3, full), (4, "1,x"), (5, "1"), (5, full), (6, None)]  # the earliest delivery of 5 is too short
    spark.createDataFrame([(i, "fire_default_v1", "gw", data, at(1), at(1, n)) for n, (i, data) in enumerate(requests)],
                          "request_id long, model_name string, client string, data string, requested_at timestamp, received_at timestamp").write.parquet(f"{base}/score_requests.parquet")
    spark.createDataFrame([(n, i, at(2)) for n, i in enumerate([1, 2, 2, 5, 9, 9])], "answer_id long, request_id long, written_at timestamp").write.parquet(f"{base}/answer_writes.parquet")
    found = {tuple(r) for r in answers.audit_written_answers(spark, base).collect()}
    assert found == {(1, "ok", 1, "right"), (2, "ok", 2, "repeated"), (3, "ok", 0, "missing"), (4, "bad_number", 0, "right"),
                     (5, "too_short", 1, "unexpected"), (6, "bad_number", 0, "right"), (9, None, 2, "stray")}


def test_drift_counts_absent_zeros(spark):
    def lines(*values):
        return spark.createDataFrame([(f"f{i}", v) for i, vs in enumerate(values) for v in vs], "dataset string, value string")

    n, counts = drift.value_counts(lines(["1 1:5", "1 1:0 2:-1", "2", "# note", "1 2:"]))
    t, training = drift.value_counts(lines(["1 1:5", "1 1:6.0", "1 3:1", "1 3:1.0"]))
    pairs = n.join(t.select(F.col("dataset").alias("training"), F.col("n_lines").alias("n_training_lines")))
    found = {r["index"]: round(r.drift, 9) for r in drift.largest_distance(pairs, counts, training).collect()}
    # index 1: 0, 0, 5 against 0, 0, 5, 6; index 2: -1, 0, 0 against zeros; index 3: zeros against 0, 0, 1, 1
    assert found == {1: 0.25, 2: round(1 / 3, 9), 3: 0.5}


def rows_made(plan):
    """Rows that each step of a finished query gave out."""
    made, kind = plan.metrics().get("numOutputRows"), plan.getClass().getSimpleName()
    yield made.get().value() if made.isDefined() else 0
    inner = plan.executedPlan() if kind == "AdaptiveSparkPlanExec" else plan.plan() if kind.endswith("QueryStageExec") else None
    for part in [inner] if inner else [plan.children().apply(i) for i in range(plan.children().size())]:
        yield from rows_made(part)


def test_drift_does_not_repeat_training_values_for_every_file(spark):
    def table(files, values):
        return spark.range(files * values).select(F.concat(F.lit("f"), F.col("id") % files).alias("dataset"), F.concat(F.lit("1 1:"), F.floor(F.col("id") / files)).alias("value"))

    (n, counts), (t, training) = drift.value_counts(table(50, 2)), drift.value_counts(table(1, 1000))
    pairs = n.crossJoin(t.select(F.col("dataset").alias("training"), F.col("n_lines").alias("n_training_lines")))
    found = drift.largest_distance(pairs, counts, training)
    rows = found.collect()
    assert len(rows) == 50 and {(r["index"], round(r.drift, 9)) for r in rows} == {(1, 0.998)}
    assert max(rows_made(found._jdf.queryExecution().executedPlan())) < 10_000  # 50 files times 1,000 training values are 50,000
