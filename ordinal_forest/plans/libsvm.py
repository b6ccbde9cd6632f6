"""Jobs over LibSVM training lines: parsing, profiles, splits and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordinal_forest.operators.libsvm import BAD, OK, SKIPPED, dense_features, parse_libsvm
from ordinal_forest.operators.split import in_test_side
from ordinal_forest.plans.common import materialize, share_within
from ordinal_forest.sources.tables import new_output_path, read_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "libsvm_lines")


def valid_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_libsvm(_lines(spark, base_dir)).filter(F.col("status") == OK)


def dealt_valid_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid lines dealt evenly over all tasks, for jobs that spend more on a line than moving it costs."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return parse_libsvm(_lines(spark, base_dir).repartition(tasks, "line_id")).filter(F.col("status") == OK)


def parse_libsvm_lines(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every line as ok, skipped or bad, with label, indices and values; bad lines quarantined."""
    p = parse_libsvm(_lines(spark, base_dir)).select(
        "line_id", "dataset", "line_no", "value", "status", "label", "indices", "values"
    )
    done = materialize(spark, p, "libsvm_status")
    done.filter(F.col("status") == BAD).select("line_id", "dataset", "line_no", "value").write.parquet(
        quarantine_path or new_output_path(spark, "libsvm_quarantine")
    )
    return done.drop("value")


def libsvm_dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: line counts by status, inferred width, label range and explicit zeros."""
    p = parse_libsvm(_lines(spark, base_dir))
    ok = F.col("status") == OK
    return p.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("status") == SKIPPED).alias("n_skipped"),
        F.count_if(F.col("status") == BAD).alias("n_bad"),
        F.count_if(ok).alias("n_ok"),
        F.max(F.array_max("indices")).cast("int").alias("width"),
        F.min("label").alias("min_label"),
        F.max("label").alias("max_label"),
        F.count_distinct("label").alias("n_labels"),
        F.coalesce(F.sum(F.size(F.filter("values", lambda v: v == 0.0))), F.lit(0)).cast("bigint").alias(
            "n_explicit_zeros"
        ),
    )


def libsvm_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per label in each file and the label's share of the file's valid lines."""
    counts = valid_lines(spark, base_dir).groupBy("dataset", "label").agg(F.count(F.lit(1)).alias("n_lines"))
    return counts.select("dataset", "label", "n_lines", share_within("n_lines", "dataset").alias("share"))


def holdout_split(spark: SparkSession, base_dir: str, seed: int = 42, weights=(1.0, 0.25)) -> DataFrame:
    """Each valid line to train or test, about 80/20, fixed by the seed and the line id."""
    v = valid_lines(spark, base_dir)
    return v.select(
        "line_id", "dataset",
        F.when(in_test_side("line_id", seed, weights), F.lit("test")).otherwise(F.lit("train")).alias("side"),
    )


def libsvm_feature_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file and written index: how often it is written, zeros, and value range."""
    v = valid_lines(spark, base_dir)
    e = v.select("dataset", F.explode(F.arrays_zip("indices", "values")).alias("e"))
    val = F.col("e.values")
    return e.groupBy("dataset", F.col("e.indices").alias("index")).agg(
        F.count(F.lit(1)).alias("n_written"),
        F.count_if(val == 0.0).alias("n_zero"),
        F.min(val).alias("min_value"),
        F.max(val).alias("max_value"),
        F.avg(val).alias("mean_value"),
    )


def libsvm_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated training examples per file: equal label and equal vector (absent = 0)."""
    v = valid_lines(spark, base_dir)
    nz = F.filter(F.arrays_zip("indices", "values"), lambda e: e["values"] != 0.0)
    key = v.select(
        "dataset", "line_no", "label",
        F.transform(nz, lambda e: e["indices"]).alias("nz_idx"),
        F.transform(nz, lambda e: e["values"]).alias("nz_val"),
    )
    return (
        key.groupBy("dataset", "label", "nz_idx", "nz_val")
        .agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("n_lines"))
        .filter(F.col("n_lines") >= 2)
        .select("dataset", "first_line_no", "n_lines")
    )


def feature_quantiles_approx(spark: SparkSession, base_dir: str, bins: int = 16) -> DataFrame:
    """Split candidates per file and feature: quantiles at 1/bins .. (bins-1)/bins.

    Absent indices count as zeros. Quantile sketches merge across partitions,
    so each (file, feature) needs no more than a sketch in memory.
    """
    v = valid_lines(spark, base_dir)
    width = v.groupBy("dataset").agg(F.max(F.array_max("indices")).alias("w"))
    dense = v.join(width, "dataset").select(
        "dataset", F.posexplode(dense_features("indices", "values", F.col("w"))).alias("pos", "x")
    )
    probs = [i / bins for i in range(1, bins)]
    return dense.groupBy("dataset", (F.col("pos") + 1).cast("int").alias("index")).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("x", probs, 10000).alias("quantiles"),
    )
