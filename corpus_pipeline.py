"""From raw documents to sharded training text, in five stages.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables
``labels`` and ``benchmark``, and returns a DataFrame that is stored before the
next stage reads it. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratedesk.llm.contamination import drop_contaminated
from ratedesk.llm.jobs import quality_weights
from ratedesk.llm.mixing import mixed_documents
from ratedesk.llm.near_duplicates import drop_near_duplicates
from ratedesk.llm.sharding import with_shards
from ratedesk.llm.toxicity import drop_toxic
from ratedesk.session import staged


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that are more likely toxic than not."""
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that contain a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and sample documents until each source has its share of words."""
    return mixed_documents(docs, quality=quality_weights(spark.read.parquet(f"{folder}/labels.parquet")))


def sharding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each document its shard."""
    return with_shards(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each stored in the cluster's shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
