"""The corpus operators bound to the tables of one folder.

Each job takes ``(spark, folder)`` and covers the whole tables ``documents``,
``embeddings``, ``pages``, ``benchmark`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratedesk.llm import (
    contamination,
    divergence,
    language_model,
    lines,
    mixing,
    near_duplicates,
    neighbours,
    passages,
    personal_data,
    sharding,
    toxicity,
    url_filter,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_weights(labels: DataFrame) -> DataFrame:
    """Sampling weight per document: good ones are four times as likely as poor ones, unlabelled ones lie between."""
    return labels.filter("quality is not null").select("doc_id", F.when(F.col("quality") == 1, 2.0).otherwise(0.5).alias("weight"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without multi-line chunks that stand elsewhere already."""
    return lines.drop_repeated_lines(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return contamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of near copies it belongs to."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages that stand elsewhere already."""
    return passages.drop_repeated_passages(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix with set source shares."""
    quality = quality_weights(_table(spark, folder, "labels"))
    mix = mixing.mix_sources(_table(spark, folder, "documents"), quality=quality)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "repeats")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("id") % 100 == 0)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document reads like those labelled good."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return language_model.cross_entropy_difference(docs, labels.filter("quality = 1").select("doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic."""
    return toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    return personal_data.span_digest(personal_data.personal_data(_table(spark, folder, "documents")))


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document, with shards of near-equal bytes."""
    shards = sharding.assign_shards(_table(spark, folder, "documents"))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return shards.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown, "curve")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How each source differs from others of its language in its choice of words."""
    return divergence.source_divergence(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(_table(spark, folder, "pages"))
