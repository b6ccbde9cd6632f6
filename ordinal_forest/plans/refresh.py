"""A store of converted observation files that follows the files as their lines land, and repairs of bad lines.

Each refresh converts only files with new lines and writes them to a folder of
its own. A manifest then names, for every file in the store, the folder that
holds its current output. It becomes visible in one step, so readers see either
the store before a refresh or the one after it. Outputs that no manifest names
any more are never read; delete them when no reader can still be using them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordinal_forest.functions import is_decimal, split_drop_trailing, strict_int, with_fields
from ordinal_forest.operators.observations import OK, class_of, distinct_lines, encode_libsvm, parse_observations
from ordinal_forest.plans.common import materialize
from ordinal_forest.plans.observations import write_libsvm_per_batch
from ordinal_forest.sources.files import current_run_folder, publish_run
from ordinal_forest.sources.tables import new_output_path, new_run_folder, read_table

MANIFEST = "batch string, run string, n_lines long"
FIRST_RUN = dt.datetime(2026, 4, 8, tzinfo=dt.timezone.utc)
WEEK = dt.timedelta(days=7)


def read_manifest(spark: SparkSession, store: str) -> DataFrame:
    """The files in the store now: ``batch``, the ``run`` folder with its output, and ``n_lines``."""
    folder = current_run_folder(spark, f"{store}/manifest")
    return spark.read.schema(MANIFEST).parquet(folder) if folder else spark.createDataFrame([], MANIFEST)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The converted lines in the store now: ``batch`` and ``value``."""
    now = read_manifest(spark, store).select("batch", "run")
    runs = [r["run"] for r in now.select("run").distinct().collect()]
    if not runs:
        return spark.createDataFrame([], "batch string, value string")
    lines = spark.read.schema("value string, run string, batch string").option("basePath", f"{store}/data").text([f"{store}/data/run={r}" for r in runs])
    return lines.join(now, ["run", "batch"], "left_semi").select("batch", "value")


def refresh_store(parsed: DataFrame, store: str, since: dt.datetime | None, until: dt.datetime) -> DataFrame:
    """Bring the store up to date with all lines landed before ``until``.

    ``parsed`` has the distinct lines with ``status`` and either ``line``, their
    LibSVM text, or the ``label`` and ``tokens`` that make it.
    Only files with a line landed from ``since`` on are judged and, if every line
    of theirs parses, written. Returns ``batch``, ``action`` and ``n_lines`` for
    these files: ``added``, ``replaced``, ``withdrawn`` or ``rejected``.
    """
    spark = parsed.sparkSession
    seen = parsed.where(F.col("landed_at") < F.lit(until))
    new = F.lit(True) if since is None else F.col("landed_at") >= F.lit(since)
    judged = seen.groupBy("batch").agg(F.count("*").alias("n"), F.count_if(F.col("status") != OK).alias("n_bad"), F.count_if(new).alias("n_new"))
    before = read_manifest(spark, store)
    held, good = F.col("held").isNotNull(), F.col("n_bad") == 0
    action = F.when(good & held, "replaced").when(good, "added").when(held, "withdrawn").otherwise("rejected")
    changes = materialize(spark, judged.where("n_new > 0").join(before.select("batch", F.lit(True).alias("held")), "batch", "left").select(
        "batch", action.alias("action"), F.when(good, F.col("n")).otherwise(0).cast("long").alias("n_lines")), "store_changes")

    accepted = changes.where("n_lines > 0").select("batch", "n_lines")
    text = F.col("line") if "line" in parsed.columns else encode_libsvm(F.col("label"))
    lines = seen.join(F.broadcast(accepted.select("batch")), "batch", "left_semi").select("batch", "line_no", text.alias("line"))
    run = write_libsvm_per_batch(lines, f"{store}/data").rsplit("run=", 1)[1]
    kept = before.join(changes.select("batch"), "batch", "left_anti")
    manifest = new_run_folder(f"{store}/manifest")
    kept.unionByName(accepted.select("batch", F.lit(run).alias("run"), "n_lines")).coalesce(1).write.parquet(manifest)
    publish_run(spark, f"{store}/manifest", manifest)
    return changes


def refresh_converted_files(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Refresh the store every week until it has seen every landed line, and report what each run did.

    Lines are parsed and encoded once. Weeks in which nothing landed leave the store alone.
    """
    store = store or new_output_path(spark, "converted_store")
    obs = parse_observations(distinct_lines(read_table(spark, base_dir, "obs_lines")))
    line = F.when(F.col("status") == OK, encode_libsvm(class_of())).alias("line")
    parsed = materialize(spark, obs.select("batch", "line_no", "landed_at", "status", line), "store_lines")
    week = F.greatest(F.floor((F.unix_micros("landed_at") - int(FIRST_RUN.timestamp()) * 1_000_000) / (WEEK // dt.timedelta(microseconds=1))) + 1, F.lit(0))
    reports, since = [], None
    for row in parsed.select(week.cast("int").alias("week")).distinct().orderBy("week").collect():
        until = FIRST_RUN + row["week"] * WEEK
        reports.append(refresh_store(parsed, store, since, until).select(F.lit(until).alias("run_at"), "batch", "action", "n_lines"))
        since = until
    out = spark.createDataFrame([], "run_at timestamp, batch string, action string, n_lines long")
    for report in reports:
        out = out.unionByName(report)
    return out


def repair_lines(lines: DataFrame) -> DataFrame:
    """Repair fields that would make the converter reject a file or training fail.

    Adds ``status`` (``sound``, ``repaired`` or ``lost``) and ``line``, the LibSVM
    text, which is null for lost lines. Fields lose the white space around them,
    then commas between digits become points, then a target loses a fraction of
    zeros; so a target of ``" 20,0"`` is read as 20.
    """
    def sound(fields: str) -> F.Column:
        n, f = F.size(fields), F.col(fields)
        return (n > 0) & strict_int(F.try_element_at(f, F.lit(-1))).isNotNull() & F.forall(F.slice(f, 1, F.greatest(n - 1, F.lit(0))), is_decimal)

    def mended(fields: str) -> F.Column:
        pointed = F.transform(fields, lambda f: F.regexp_replace(F.regexp_replace(f, r"\A[ \t\r\n]+|[ \t\r\n]+\z", ""), r"(?<=[0-9]),(?=[0-9])", "."))
        return F.transform(pointed, lambda f, i: F.when(i == F.size(fields) - 1, F.regexp_replace(f, r"\A([+-]?[0-9]+)\.0+\z", "$1")).otherwise(f))

    # each step is computed once per line, and only lines that are not sound are mended
    raw = with_fields(lines, _raw=split_drop_trailing("value", ";"))
    checked = with_fields(raw, _sound=F.coalesce(sound("_raw"), F.lit(False)))
    picked = with_fields(checked, fields=F.when(F.col("_sound"), F.col("_raw")).otherwise(mended("_raw")))
    judged = with_fields(picked, status=F.when(F.col("_sound"), "sound").when(sound("fields"), "repaired").otherwise("lost"))
    split = with_fields(judged, target=strict_int(F.try_element_at("fields", F.lit(-1))), tokens=F.slice("fields", 1, F.greatest(F.size("fields") - 1, F.lit(0))))
    label = F.when(F.col("kind") == "fire", class_of()).otherwise(F.col("target"))
    return split.withColumn("line", F.when(F.col("status") != "lost", encode_libsvm(label))).drop("_raw", "_sound", "fields", "target", "tokens")


def repair_observation_files(spark: SparkSession, base_dir: str, out_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Convert every line that can be saved, one LibSVM output per file; lost lines go to a quarantine table."""
    done = materialize(spark, repair_lines(distinct_lines(read_table(spark, base_dir, "obs_lines"))), "repaired_lines")
    write_libsvm_per_batch(done.where("line is not null"), out_path or new_output_path(spark, "repaired"))
    done.where("line is null").select("line_id", "batch", "line_no", "value").write.parquet(quarantine_path or new_output_path(spark, "lost_lines"))
    return done.select("line_id", "batch", "status", "line")
