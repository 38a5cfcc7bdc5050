"""Writing one computation into two tables in a single pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

ROUTE = "_route"


def write_split(df: DataFrame, folder: str, accept: Column, accepted: str, rejected: str) -> str:
    """Write ``df`` once, partitioned into an accepted and a rejected table.

    The plan runs once; Spark's commit protocol publishes the whole output or
    nothing. The tables are ``<folder>/_route=<accepted>`` and
    ``<folder>/_route=<rejected>``; read them back with ``read_route``.
    """
    routed = df.withColumn(ROUTE, F.when(accept, F.lit(accepted)).otherwise(F.lit(rejected)))
    routed.write.mode("errorifexists").partitionBy(ROUTE).parquet(folder)
    return folder


def read_route(spark: SparkSession, folder: str, like: DataFrame, route: str) -> DataFrame:
    """One table of a split output, with the schema of the frame that was written."""
    schema = StructType([*like.schema.fields, StructField(ROUTE, StringType())])
    return spark.read.schema(schema).parquet(folder).filter(F.col(ROUTE) == route).drop(ROUTE)
