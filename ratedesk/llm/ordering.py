"""Ranks and running totals over sorted rows, without one task seeing a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratedesk.session import staged


def running_totals(df: DataFrame, order: list[Column], value: str, group: list[str] = ()) -> DataFrame:
    """Add ``before_rows`` and ``before_total``: count and sum of ``value`` over earlier rows of the group.

    Rows are dealt out by ranges of group and ``order``, numbered inside their
    range, and shifted by the totals of earlier ranges, which form a small
    table. A group of any size spreads over many tasks. Null group values form
    one group. Rows equal in ``order`` take some order of their own, which the
    stored result then keeps.
    """
    group = list(group)
    ranged = staged(df.repartitionByRange(*[F.col(g) for g in group], *order).withColumn("_range", F.spark_partition_id()), "ranges")
    sums = ranged.groupBy("_range", *group).agg(F.count("*").alias("_n"), F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shift = sums.select(F.col("_range").alias("_r"), *[F.col(g).alias(f"_{g}") for g in group], F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum"))
    inside = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    numbered = ranged.withColumn("_k", F.count("*").over(inside)).withColumn("_s", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    same = [F.col("_range") == F.col("_r")] + [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in group]
    joined = numbered.join(shift, same)
    return joined.select(*df.columns, (F.col("_n") + F.col("_k")).alias("before_rows"), (F.col("_sum") + F.col("_s")).alias("before_total"))
