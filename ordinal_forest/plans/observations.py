"""Jobs over landed observation lines: validation, reports and conversion.

Every job first reduces repeated deliveries to one row per ``line_id`` (a
shuffle on an evenly spread key), then aggregates with map-side partial
aggregation, so the archive file that holds a tenth of all lines never sits
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordinal_forest.functions import band_score
from ordinal_forest.functions.time import seconds_between
from ordinal_forest.operators.observations import (
    OK,
    class_of,
    distinct_lines,
    encode_libsvm,
    numeric_features,
    parse_observations,
)
from ordinal_forest.plans.common import materialize, share_within
from ordinal_forest.sources.files import publish_run, write_text_per_key
from ordinal_forest.sources.tables import new_output_path, new_run_folder, read_table

# Line numbers covered by one part of a converted file.
PART_LINES = 100_000


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_observations(distinct_lines(read_table(spark, base_dir, "obs_lines")))


def line_copies(obs: DataFrame) -> DataFrame:
    """One row per line_id with the number of times it was delivered.

    Copies are whole-row identical, so grouping on every column is grouping
    on ``line_id`` and stays a hash aggregate.
    """
    return obs.groupBy("line_id", "batch", "kind", "line_no", "value", "landed_at").agg(
        F.count(F.lit(1)).alias("n_copies")
    ).withColumn("last_landed_at", F.col("landed_at"))


def validate_observation_lines(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Classify every line as ok, bad_target or no_fields; quarantine the rest.

    Lines that are not ok are written, raw, to a quarantine table so that a
    data team can inspect and resubmit them.
    """
    p = _parsed(spark, base_dir).select(
        "line_id", "batch", "kind", "line_no", "value", "status", "target",
        F.col("n_features").cast("int").alias("n_features"),
    )
    done = materialize(spark, p, "observation_status")
    done.filter(F.col("status") != OK).select("line_id", "batch", "line_no", "value", "status").write.parquet(
        quarantine_path or new_output_path(spark, "observation_quarantine")
    )
    return done.select("line_id", "batch", "kind", "status", "target", "n_features")


def observation_batch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: lines, redeliveries, failing lines and whether conversion accepts it.

    The heavy aggregation groups on (batch, kind), all hash-aggregated with
    map-side partial results; the few resulting rows are then folded per batch.
    """
    lines = parse_observations(line_copies(read_table(spark, base_dir, "obs_lines")))
    bad = F.col("status") != OK
    per_kind = lines.groupBy("batch", "kind").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("n_copies") - 1).alias("n_redelivered"),
        F.count_if(bad).alias("n_bad"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line_no"),
        F.min(F.when(~bad, F.col("n_features"))).alias("min_features"),
        F.max(F.when(~bad, F.col("n_features"))).alias("max_features"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    )
    return per_kind.groupBy("batch").agg(
        F.min("kind").alias("kind"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_redelivered").alias("n_redelivered"),
        F.sum("n_bad").alias("n_bad"),
        F.min("first_bad_line_no").alias("first_bad_line_no"),
        (F.sum("n_bad") == 0).alias("accepted"),
        F.min("min_features").cast("int").alias("min_features"),
        F.max("max_features").cast("int").alias("max_features"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    )


def _fire_ok(spark: SparkSession, base_dir: str) -> DataFrame:
    obs = read_table(spark, base_dir, "obs_lines").filter(F.col("kind") == "fire")
    return parse_observations(distinct_lines(obs)).filter(F.col("status") == OK)


def band_counts_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per hazard class 1-5 in each fire file, with the class's share of the file."""
    counts = (
        _fire_ok(spark, base_dir)
        .groupBy("batch", band_score("target").alias("band"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    return counts.select("batch", "band", "n_lines", share_within("n_lines", "batch").alias("share"))


def fire_score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per raw fire score, with the band of the score."""
    return (
        _fire_ok(spark, base_dir)
        .groupBy(F.col("target").alias("score"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .select("score", band_score("score").alias("band"), "n_lines")
    )


def duplicate_observation_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identical texts repeated within one file (byte-exact), with their line range."""
    lines = distinct_lines(read_table(spark, base_dir, "obs_lines"))
    return (
        lines.groupBy("batch", "value")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
        .filter(F.col("n_lines") >= 2)
    )


def observation_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Convertible lines with all-numeric features as (label, features) for training."""
    p = _parsed(spark, base_dir)
    all_num, values = numeric_features()
    return p.filter((F.col("status") == OK) & all_num).select(
        "line_id", "batch", "kind", class_of().cast("double").alias("label"), values.alias("features")
    )


def parsed_once(spark: SparkSession, obs: DataFrame, kind: str) -> DataFrame:
    """The distinct lines of one kind, parsed, written and read back, so that jobs scan the landed table once."""
    lines = parse_observations(distinct_lines(obs.filter(F.col("kind") == kind)))
    return materialize(spark, lines.select("line_id", "batch", "line_no", "status", "target", "tokens"), f"parsed_{kind}")


def judged_batches(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed lines of accepted files, rejected files with the first failing line).

    A file is converted all or nothing: one failing line rejects it. The names
    of accepted files are sent to all tasks, so lines stay where they are and a
    very large file is never sorted by one task.
    """
    verdict = lines.groupBy("batch").agg(
        F.count_if(F.col("status") != OK).alias("n_bad"),
        F.min(F.when(F.col("status") != OK, F.col("line_no"))).alias("first_bad_line_no"),
    )
    accepted = lines.join(F.broadcast(verdict.filter(F.col("n_bad") == 0).select("batch")), "batch", "left_semi")
    return accepted, verdict.filter(F.col("n_bad") > 0)


def libsvm_text(accepted: DataFrame, kind: str) -> DataFrame:
    """Accepted lines as LibSVM text in ``line``: fire targets banded, risk targets as they are."""
    label = band_score("target") if kind == "fire" else F.col("target")
    return accepted.select("line_id", "batch", "line_no", encode_libsvm(label).alias("line"))


def write_libsvm_per_batch(accepted: DataFrame, path: str) -> str:
    """One LibSVM text output per accepted file (a folder per batch) in a new run folder.

    The run folder is published as the current output under ``path``, which
    ``read_current_run`` reads, and returned; earlier runs are kept.

    Lines are dealt by file and stretch of ``PART_LINES`` line numbers: a file has
    one part for each stretch, in line order, and a very large file is spread over
    many tasks.
    """
    run = new_run_folder(path)
    part = F.floor(F.col("line_no") / PART_LINES).cast("int").alias("part")
    dealt = accepted.select("batch", part, "line_no", "line").repartition("batch", "part").sortWithinPartitions("batch", "line_no")
    write_text_per_key(dealt.select("batch", "part", "line"), run)
    publish_run(accepted.sparkSession, path, run)
    return run


def _convert(spark: SparkSession, base_dir: str, kind: str, out_path: str | None) -> DataFrame:
    accepted, rejected = judged_batches(parsed_once(spark, read_table(spark, base_dir, "obs_lines"), kind))
    done = materialize(spark, libsvm_text(accepted, kind), f"convert_{kind}")
    write_libsvm_per_batch(done, out_path or new_output_path(spark, f"libsvm_{kind}"))
    rejected.write.parquet(new_output_path(spark, f"rejected_{kind}"))
    return done


def convert_fire_batches(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Convert fire files to five-class LibSVM text, all or nothing per file."""
    return _convert(spark, base_dir, "fire", out_path)


def convert_risk_batches(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Convert risk files to LibSVM text with the target kept as the class."""
    return _convert(spark, base_dir, "risk", out_path)


def feature_token_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per kind and feature position: empties, non-numbers and numeric range."""
    p = _parsed(spark, base_dir).filter(F.col("status") == OK)
    tok = p.select("kind", F.posexplode("tokens").alias("pos", "tok"))
    num = F.when(F.col("tok").rlike(r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"),
                 F.col("tok").try_cast("double"))
    return tok.groupBy("kind", (F.col("pos") + 1).cast("int").alias("position")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("tok") == "").alias("n_empty"),
        F.count_if((F.col("tok") != "") & num.isNull()).alias("n_non_numeric"),
        F.min(num).alias("min_value"),
        F.max(num).alias("max_value"),
        F.avg(num).alias("mean_value"),
    )


def distinct_lines_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct texts per file (HyperLogLog++, about 1% error), exact row count."""
    obs = read_table(spark, base_dir, "obs_lines")
    return obs.groupBy("batch").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("value", rsd=0.01).alias("approx_distinct"),
    )


def frequent_lines_topk(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k texts on most lines across all files, ties by text in code-point order."""
    lines = distinct_lines(read_table(spark, base_dir, "obs_lines"))
    counts = lines.groupBy("value").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("batch").alias("n_batches")
    )
    top = counts.orderBy(F.col("n_lines").desc(), F.col("value").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("n_lines").desc(), F.col("value").asc())).cast("int").alias("rank"),
        "value", "n_lines", "n_batches",
    )


def batch_band_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total variation distance between each fire file's class mix and the overall mix.

    drift = 1/2 sum_k |p_k - q_k|. Bands absent from a file contribute q_k, so
    the sum runs over the file's own bands plus (1 - sum of their q_k).
    """
    per = _fire_ok(spark, base_dir).groupBy("batch", band_score("target").alias("band")).agg(
        F.count(F.lit(1)).alias("n")
    )
    overall = per.groupBy("band").agg(F.sum("n").alias("nb"))
    overall = overall.select("band", (F.col("nb") / F.sum("nb").over(Window.partitionBy())).alias("q"))
    # at most five bands: a bounded table, safe to broadcast
    j = per.join(F.broadcast(overall), "band").withColumn("p", share_within("n", "batch"))
    return j.groupBy("batch").agg(
        F.sum("n").alias("n_lines"),
        (0.5 * (F.sum(F.abs(F.col("p") - F.col("q"))) + 1.0 - F.sum("q"))).alias("drift"),
    ).select("batch", "n_lines", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("drift"))).alias("drift"))


def feature_count_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many features ok lines carry, per kind."""
    p = _parsed(spark, base_dir).filter(F.col("status") == OK)
    return p.groupBy("kind", F.col("n_features").cast("int").alias("n_features")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("batch").alias("n_batches")
    )


def landing_delay_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: lines landing a day or more after its first line, and the longest delay."""
    lines = distinct_lines(read_table(spark, base_dir, "obs_lines")).select("batch", "landed_at")
    first = lines.groupBy("batch").agg(F.min("landed_at").alias("first_landed_at"))
    j = lines.join(first, "batch")
    delay = seconds_between("landed_at", "first_landed_at")
    return j.groupBy("batch", "first_landed_at").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(delay >= 86400).alias("n_late"),
        F.floor(F.max(delay) / 3600).cast("bigint").alias("max_delay_hours"),
    )


def score_percentiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the fire score per file."""
    return _fire_ok(spark, base_dir).groupBy("batch").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.percentile_approx("target", [0.5, 0.9], 10000).alias("q"),
    ).select("batch", "n_lines", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
