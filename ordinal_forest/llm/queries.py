"""Ready-made corpus jobs over a folder of tables, each ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordinal_forest.llm import ann, centroids, langid, mixing, ngram_join, packing, quality, repeats, topk, toxicity
from ordinal_forest.llm.text import fold_of
from ordinal_forest.sources.tables import read_table

#: Target shares of tokens per language in the training mix.
LANGUAGE_SHARES = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}


def _held_out(folds: int, fold: int):
    return F.coalesce(fold_of("doc_id", folds) == fold, F.lit(False))


def labels_of(spark: SparkSession, base_dir: str, label: str) -> DataFrame:
    """One label per document; where a document's labels differ, the smallest counts."""
    return read_table(spark, base_dir, "labels").where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.min(label).alias(label))


def _decided(scores: DataFrame, folds: int, fold: int) -> DataFrame:
    return scores.select("doc_id", _held_out(folds, fold).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for toxicity with a model that never saw every fourth fold of the labels."""
    docs = read_table(spark, base_dir, "documents")
    machine = toxicity.fit_toxicity(docs, labels_of(spark, base_dir, "toxic").where(~_held_out(4, 2)))
    return _decided(toxicity.score_toxicity(docs, machine), 4, 2)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for quality with neighbours from four fifths of the labels."""
    docs = read_table(spark, base_dir, "documents")
    model = quality.fit_quality(docs, labels_of(spark, base_dir, "quality").where(~_held_out(5, 0)))
    return _decided(quality.score_quality(docs, model), 5, 0)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language with models of four fifths of the documents."""
    docs = read_table(spark, base_dir, "documents")
    models = langid.fit_languages(docs.where(~_held_out(5, 0)))
    found = langid.identify_languages(docs, models)
    return found.select("doc_id", _held_out(5, 0).alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected")


def training_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into length buckets and token-budget batches."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"))


def language_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rates and copies per document that bring the languages' tokens to their target shares."""
    docs = read_table(spark, base_dir, "documents")
    return mixing.mix_to_targets(docs, docs, "lang", LANGUAGE_SHARES, least_rate=1.0).drop("mark")


def highest_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth vector with all others."""
    return topk.search_exactly(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth vector."""
    return ann.search_nearby(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of every document without its repeated 200-byte strings, as a digest."""
    found = repeats.remove_repeats(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents that share at least 90% of their three-word shingles."""
    return ngram_join.join_similar(read_table(spark, base_dir, "documents"))


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assign every vector of 64 components to one of eight centroids."""
    return centroids.cluster_vectors(read_table(spark, base_dir, "embeddings"))
