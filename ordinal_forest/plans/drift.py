"""How far today's LibSVM files are from the files that saved forests were trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordinal_forest.operators.libsvm import valid_libsvm
from ordinal_forest.plans.common import materialize
from ordinal_forest.sources.tables import read_table


def value_counts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid lines per file, and how often each file writes each value at each index.

    Lines are parsed once: each also counts as a value at index 0, which no line can write.
    """
    valid = valid_libsvm(lines).select("dataset", F.arrays_zip("indices", "values").alias("items"))
    line = F.array(F.struct(F.lit(0).alias("indices"), F.lit(0.0).alias("values")))
    written = valid.select("dataset", F.explode(F.concat("items", line)).alias("item"))
    counts = materialize(lines.sparkSession, written.groupBy("dataset", F.col("item.indices").alias("index"), (F.col("item.values") + 0.0).alias("value")).agg(F.count("*").alias("n")), "value_counts")
    return counts.where("index = 0").select("dataset", F.col("n").alias("n_lines")), counts.where("index > 0")


def _steps(counts: DataFrame, files: DataFrame, also: DataFrame, name: str) -> DataFrame:
    """Lines of each file up to and below each of its values, per index.

    ``files`` has ``name`` and ``n_lines``. Lines that do not write an index have
    0 there. ``also`` has further values at which a file is wanted.
    """
    key = [name, "index"]
    written = counts.groupBy(*key).agg(F.sum("n").alias("written"))
    wanted = also.select(*key).distinct().join(written, key, "full").join(files, name)
    rest = wanted.select(*key, F.lit(0.0).alias("value"), (F.col("n_lines") - F.coalesce("written", F.lit(0))).alias("n"), F.coalesce("written", F.lit(0)).alias("written"))
    none = F.lit(0).cast("long")
    steps = counts.select(*key, "value", "n", none.alias("written")).unionByName(rest).unionByName(also.select(*key, "value", none.alias("n"), none.alias("written")))
    steps = steps.groupBy(*key, "value").agg(F.sum("n").alias("n"), F.sum("written").alias("written"))
    upto = F.sum("n").over(Window.partitionBy(*key).orderBy("value"))
    return steps.select(*key, "value", "written", upto.alias("upto"), (upto - F.col("n")).alias("below"))


def largest_distance(pairs: DataFrame, counts: DataFrame, training_counts: DataFrame) -> DataFrame:
    """The largest difference between the cumulative shares of two files' values, per index.

    ``pairs`` names the files to compare (``dataset``, ``training``) and their
    lines. Between two neighbouring values of a file its own share stands still
    while that of the training file only rises, so they differ most at a value of
    the file or just below one. Each training file is therefore summed up once,
    over the distinct values of all files, and looked up there; its values are
    not repeated for every file.
    """
    training_counts = training_counts.withColumnRenamed("dataset", "training")
    files = pairs.select("dataset", "n_lines").distinct()
    trained = pairs.select("training", F.col("n_training_lines").alias("n_lines")).distinct()
    only_there = training_counts.join(trained, "training", "left_semi").select("index").distinct().crossJoin(files.select("dataset"))
    own = _steps(counts.join(files, "dataset", "left_semi"), files, only_there.select("dataset", "index", F.lit(0.0).alias("value")), "dataset")
    values = own.select("index", "value").distinct().crossJoin(trained.select("training"))
    then = _steps(training_counts.join(trained, "training", "left_semi"), trained, values, "training")
    then = then.select("training", "index", "value", F.col("written").alias("t_written"), F.col("upto").alias("t_upto"), F.col("below").alias("t_below"))
    met = own.join(pairs, "dataset").join(then, ["training", "index", "value"])
    gaps = [F.abs(F.col(mine) / F.col("n_lines") - F.col(theirs) / F.col("n_training_lines")) for mine, theirs in (("upto", "t_upto"), ("below", "t_below"))]
    found = met.groupBy("training", "dataset", "index", "n_lines", "n_training_lines").agg(F.max(F.greatest(*gaps)).alias("drift"), F.max(F.col("written") + F.col("t_written")).alias("written"))
    return found.where("written > 0").drop("written")


def dataset_drift_vs_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance of each LibSVM file from each saved forest's training file, per feature.

    Files without a valid line are not compared. Files trained on by several
    forests are compared once.
    """
    lines, counts = value_counts(read_table(spark, base_dir, "libsvm_lines"))
    models = read_table(spark, base_dir, "forest_models").select("model_name", F.col("dataset").alias("training")).distinct()
    snapshots = read_table(spark, base_dir, "training_snapshots").join(models.select(F.col("training").alias("dataset")).distinct(), "dataset", "left_semi")
    training_lines, training_counts = value_counts(snapshots)
    # every file meets the few training files of the catalogue, so those are gathered into one list
    catalogue = training_lines.groupBy().agg(F.collect_list(F.struct(F.col("dataset").alias("training"), F.col("n_lines").alias("n_training_lines"))).alias("all"))
    trained = catalogue.first()["all"]
    if not trained:
        return spark.createDataFrame([], "model_name string, dataset string, index int, n_lines bigint, n_training_lines bigint, drift double")
    each = F.array(*[F.struct(F.lit(t.training).alias("training"), F.lit(t.n_training_lines).cast("long").alias("n_training_lines")) for t in trained])
    pairs = lines.select("dataset", "n_lines", F.explode(each).alias("one")).select("dataset", "n_lines", "one.*")
    return largest_distance(pairs, counts, training_counts).join(models, "training").select(
        "model_name", "dataset", "index", "n_lines", "n_training_lines", "drift")
