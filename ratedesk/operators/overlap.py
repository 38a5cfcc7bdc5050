"""Groups that share most of their items, without comparing every pair of groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratedesk.session import staged


def similar_sets(members: DataFrame, group: str, items: list[str], least: float) -> DataFrame:
    """``(group, similar, shared, similarity)``: groups whose sets of items overlap by ``least`` or more.

    Similarity is the number of shared items over that of all items of both.
    Groups with equal sets are compared as one: the smallest stands for all, and
    each other gives one row that names it, with similarity 1. Every further row
    is a pair of such representatives, smaller first.

    Items are ranked from rare to common. Two sets that overlap enough share one
    of their rarest items, so only groups that meet on one of these are counted.
    """
    item = F.xxhash64(F.to_json(F.struct(*items)))
    rows = staged(members.select(F.col(group).alias("g"), item.alias("item")).distinct(), "set-members")
    # Equal sets have equal sizes and equal sums of two independent hashes.
    sums = [F.sum(F.xxhash64("item", F.lit(seed)).cast("decimal(20,0)")).alias(f"sum{seed}") for seed in (1, 2)]
    sets = rows.groupBy("g").agg(F.count("*").alias("size"), *sums)
    first = sets.groupBy("size", "sum1", "sum2").agg(F.min("g").alias("first"))
    sets = staged(sets.join(first, ["size", "sum1", "sum2"]).select("g", "first", "size"), "equal-sets")
    copies = sets.filter("g != first").select(F.col("first").alias("a"), F.col("g").alias("b"), F.col("size").alias("shared"), F.lit(1.0).alias("similarity"))

    rows = rows.join(sets.filter("g = first").select("g", "size"), "g")
    seen = rows.groupBy("item").agg(F.count("*").alias("seen")).filter("seen > 1")
    ranked = rows.join(seen, "item", "left").withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(F.coalesce("seen", F.lit(1)), "item")))
    # A set can miss size - ceil(least * size) items of its partner's and still overlap enough.
    rare = ranked.filter((F.col("rank") <= F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1) & F.col("seen").isNotNull())
    side = lambda name: rare.select("item", F.col("g").alias(name), F.col("size").alias(f"{name}_size"))
    fits = (F.col("a") < F.col("b")) & (F.least("a_size", "b_size") >= F.greatest("a_size", "b_size") * least - 1e-9)
    met = side("a").join(side("b"), "item").filter(fits).drop("item").distinct()
    met = met.join(rows.select(F.col("g").alias("a"), "item"), "a").join(rows.select(F.col("g").alias("b"), "item"), ["b", "item"])
    counted = met.groupBy("a", "b", "a_size", "b_size").agg(F.count("*").alias("shared"))
    counted = counted.withColumn("similarity", F.col("shared") / (F.col("a_size") + F.col("b_size") - F.col("shared")))
    pairs = counted.filter(F.col("similarity") >= least).select("a", "b", "shared", "similarity")
    return copies.union(pairs).select(F.col("a").alias(group), F.col("b").alias("similar"), "shared", "similarity")
