"""From raw documents to training batches, in five stages.

Each stage reads the documents that the one before it kept, decides about all of
them, and is written as Parquet before the next begins, so a lost executor or a
stopped run costs one stage at most. All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordinal_forest.llm import mixing, ngram_join, packing, quality, repeats
from ordinal_forest.llm.queries import LANGUAGE_SHARES, labels_of
from ordinal_forest.llm.scratch import write_once
from ordinal_forest.sources.tables import read_table

#: Documents below this probability of good quality are rejected.
LEAST_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that their labelled neighbours vote to be of low quality."""
    model = quality.fit_quality(docs, labels_of(spark, base_dir, "quality"))
    return quality.score_quality(docs, model, keep_rows=True).where(F.col("score") >= LEAST_QUALITY).select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80% of its five-word shingles.

    Repeated rows of that document are copies too, so one of them stays.
    Documents without words are similar to none, so all of them stay. Rows are
    told apart by id and text, since ids may be missing or given twice.
    """
    marked = docs.withColumn("mark", F.xxhash64("doc_id", "text"))
    groups = ngram_join.join_similar(marked, words=5, percent=80, key="mark").where("n_shingles > 0")
    members = groups.select(F.col("doc_id").alias("mark"), F.col("component_id").alias("group")).join(marked.select("mark", "doc_id").distinct(), "mark")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "mark"))
    kept = members.groupBy("group").agg(first.alias("first")).select("first.mark")
    worded = F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    one_each = marked.where(worded).join(kept, "mark", "left_semi").dropDuplicates(["mark"])
    return one_each.unionByName(marked.where(~worded)).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that occur more than once; a document may end up empty."""
    left = repeats.remove_repeats(docs, whole_characters=True).withColumn("text", F.col("kept").cast("string"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*[changed.get(c, F.col("row").getField(c) if c != "text" else None).alias(c) for c in docs.columns])


def mix_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat documents of rare languages until each language has its share of tokens; none is dropped."""
    mixed = mixing.mix_to_targets(docs, docs, "lang", LANGUAGE_SHARES, least_rate=1.0)
    copies = mixed.where("copies > 1").groupBy("doc_id", "mark").agg(F.min("copies").alias("copies"))
    marked = docs.withColumn("mark", F.xxhash64("doc_id", "text")).join(copies, ["doc_id", "mark"], "left")
    return marked.withColumn("copy", F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1))))).select(docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Assign every document a length bucket and a batch within the token budget."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_similar),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_languages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, base_dir), name)
    return docs
