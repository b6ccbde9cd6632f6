"""Streaming jobs: after draining a landing folder with a stop and restart
midway, the output equals what the batch job computes over the same table."""

import pytest
from pyspark.sql import functions as F

from ordinal_forest.functions import hour_start
from ordinal_forest.plans import observations as ob
from ordinal_forest.plans import requests as rq
from ordinal_forest.plans import telemetry as te
from ordinal_forest.plans.oracle_check import compare
from ordinal_forest.sources.models import load_given_forests
from ordinal_forest.sources.tables import new_output_path
from ordinal_forest.streaming import jobs as sj


def _land_and_drain(spark, df, time_col, start, slices=4):
    """Write df as time-ordered slices; run the job after half of them and after all."""
    landing = new_output_path(spark, "test_landing")
    cuts = df.agg(F.percentile_approx(F.unix_micros(time_col), [i / slices for i in range(1, slices)])).first()[0]
    t = F.unix_micros(time_col)
    for i in range(slices):
        cond = F.lit(True)
        if i > 0:
            cond = cond & (t > F.lit(cuts[i - 1]))
        if i < slices - 1:
            cond = cond & (t <= F.lit(cuts[i]))
        df.filter(cond).write.parquet(f"{landing}/part{i:03d}")
        if i in (slices // 2 - 1, slices - 1):
            sj.run_until_caught_up(start(f"{landing}/*"))


def _same(a, b):
    diffs = compare(a.collect(), a.columns, b.collect(), b.columns)
    assert not diffs, "\n".join(diffs)


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


def test_request_scoring_stream_equals_batch(spark, base):
    req = spark.read.parquet(f"{base}/score_requests.parquet")
    nodes = spark.read.parquet(f"{base}/forest_nodes.parquet")
    models = spark.read.parquet(f"{base}/forest_models.parquet")
    forests = load_given_forests(spark, nodes, models, [r[0] for r in models.select("model_name").collect()],
                                 cache_key=base)
    catalog = rq.model_widths(spark, base)
    out, ck = new_output_path(spark, "t_answers"), new_output_path(spark, "t_ck")
    _land_and_drain(spark, req, "received_at",
                    lambda src: sj.start_request_scoring(spark, src, req.schema, catalog, forests, out, ck))
    batch = rq.answered_requests(spark, base).select("request_id", "model_name", "status", "prediction")
    _same(sj.read_answers(spark, out).select(*batch.columns), batch)


def test_log_receiver_stream_equals_batch(spark, base):
    ev = spark.read.parquet(f"{base}/log_events.parquet")
    out, ck = new_output_path(spark, "t_log"), new_output_path(spark, "t_ck")
    _land_and_drain(spark, ev, "received_at", lambda src: sj.start_log_receiver(spark, src, ev.schema, out, ck))
    batch = te.receive_log_events(spark, base)
    _same(spark.read.parquet(out).select(*batch.columns), batch)


def test_line_conversion_stream_counts_each_line_once(spark, base):
    obs = spark.read.parquet(f"{base}/obs_lines.parquet")
    out, ck = new_output_path(spark, "t_conv"), new_output_path(spark, "t_ck")
    _land_and_drain(spark, obs, "landed_at", lambda src: sj.start_line_conversion(spark, src, obs.schema, out, ck))
    got = sj.read_conversion(spark, out)
    assert got.count() == got.select("line_id").distinct().count() == obs.select("line_id").distinct().count()
    status = ob.validate_observation_lines(spark, base)
    expected_ok = status.filter("status = 'ok' AND kind IN ('fire', 'risk')").count()
    assert got.filter("status = 'ok'").count() == expected_ok


def test_landing_ledger_counts_match_batch(spark, base):
    obs = spark.read.parquet(f"{base}/obs_lines.parquet")
    out, ck = new_output_path(spark, "t_ledger"), new_output_path(spark, "t_ck")
    _land_and_drain(spark, obs, "landed_at", lambda src: sj.start_line_ledger(spark, src, obs.schema, out, ck))
    got = sj.daily_counts_from_ledger(spark, out)
    batch = ob.landing_delay_report(spark, base).select(
        "batch", F.expr("date_from_unix_date(floor(unix_seconds(first_landed_at) / 86400))").alias("batch_day"),
        "n_lines", "n_late")
    _same(got, batch)


def test_hourly_counts_write_only_what_changed(spark, base):
    ev = spark.read.parquet(f"{base}/log_events.parquet")
    out, ck = new_output_path(spark, "t_hourly"), new_output_path(spark, "t_ck")
    _land_and_drain(spark, ev, "received_at", lambda src: sj.start_hourly_user_counts(spark, src, ev.schema, out, ck))
    kept = ev.where("user_name is not null and msg is not null")
    _same(sj.hourly_user_counts(spark, out), kept.groupBy(hour_start("received_at").alias("window_start"), "user_name").agg(F.count("*").alias("n_events")))
    # the events came in order of time, so only the hour at the stop is in both micro-batches
    hours = spark.read.parquet(f"{out}/counts").groupBy("window_start").agg(F.count_distinct("epoch").alias("n")).where("n > 1")
    assert hours.count() <= 1


def test_first_delivery_wins_and_repeats_stay_out(spark):
    """Made-up requests: a repeat within a file, one in a later file, and one received earlier but landed later."""
    landing, out, ck = (new_output_path(spark, kind) for kind in ("t_requests", "t_firsts", "t_ck"))
    hour = 1_780_000_000 // 3600 * 3600
    batches = [[(1, "a", 0, 20), (1, "b", 1, 10), (2, "a", 0, 30)], [(1, "c", 2, 40), (3, "c", 2, 50), (2, "c", 2, 5)]]
    for i, rows in enumerate(batches):
        df = spark.createDataFrame([(r, m, hour + 3600 * h, hour + at) for r, m, h, at in rows], "request_id long, model_name string, requested_at long, received_at long")
        df = df.withColumns({c: F.timestamp_seconds(c) for c in ("requested_at", "received_at")})
        df.write.parquet(f"{landing}/part{i}")
        sj.run_until_caught_up(sj.start_hourly_request_counts(spark, f"{landing}/*", df.schema, out, ck))
    got = {(int(r.window_start.timestamp() - hour) // 3600, r.model_name, r.n_requests) for r in sj.hourly_request_counts(spark, out).collect()}
    assert got == {(1, "b", 1), (0, "a", 1), (2, "c", 1)}
