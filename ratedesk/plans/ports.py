"""Port-name jobs: unknown and ambiguous names, variants, clusters, suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratedesk.operators import ports as P
from ratedesk.operators.components import component_roots
from ratedesk.operators.spelling import similar_names
from ratedesk.plans.common import kept
from ratedesk.session import ship_package, staged
from ratedesk.sources import tables as T


def unknown_port_names(spark: SparkSession, folder: str) -> DataFrame:
    """Origin and destination names of kept rows that the lookup cannot code."""
    return P.unknown_port_names(kept(spark, folder), T.port_lookup(spark, folder))


def ambiguous_port_names(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup names carrying two or more distinct codes."""
    return P.ambiguous_port_names(T.port_lookup(spark, folder))


def port_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup names that differ only in case, edge spaces or Unicode composition."""
    return P.port_name_variants(T.port_lookup(spark, folder))


def port_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup names linked by a shared code or folded spelling, grouped into clusters.

    The names, codes and folded spellings form a bipartite graph (name-code and
    name-spelling edges, never name-name pairs); each name's cluster is the
    smallest name of its connected component.
    """
    ship_package(spark)
    ports = T.port_lookup(spark, folder)
    names = ports.select("port_name").distinct().withColumn("_f", P.fold_name(F.col("port_name")))
    code_edges = ports.filter(F.col("port_code").isNotNull()).select(
        F.concat(F.lit("n:"), "port_name").alias("src"), F.concat(F.lit("c:"), "port_code").alias("dst")
    )
    fold_edges = names.select(
        F.concat(F.lit("n:"), "port_name").alias("src"), F.concat(F.lit("f:"), "_f").alias("dst")
    )
    edges = code_edges.union(fold_edges).distinct()
    roots = component_roots(edges, "src", "dst").withColumnRenamed("v", "_v")
    named = names.select("port_name", F.concat(F.lit("n:"), "port_name").alias("_v")).join(roots, "_v", "left")
    named = named.select("port_name", F.coalesce("root", "_v").alias("_root"))
    named = named.join(named.groupBy("_root").agg(F.min("port_name").alias("cluster")), "_root").drop("_root")
    codes = ports.join(named, "port_name").groupBy("cluster").agg(P.sorted_codes().alias("codes"))
    sizes = named.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return named.join(sizes, "cluster").join(codes, "cluster").select("port_name", "cluster", "cluster_size", "codes")


def suggest_port_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested codes for place names of kept rates that the lookup cannot code.

    Two sources of evidence, both learned from the lookup itself:

    * ``folded``: a lookup name with the same folded spelling (case, edge
      spaces, Unicode composition); suggested when its codes agree on one.
    * ``country``: names are ``City, Country`` and codes start with a
      two-letter country prefix; the prefix most lookup names of that country
      use is offered when no spelling matches.
    """
    ship_package(spark)
    ports = T.port_lookup(spark, folder)
    unknown = P.unknown_port_names(kept(spark, folder), ports)
    names = unknown.groupBy("name").agg(
        F.sum("rows").cast("long").alias("rows"), F.count_distinct("workbook_id").cast("long").alias("workbooks")
    ).withColumn("_f", P.fold_name(F.col("name")))
    country = F.lower(F.trim(F.element_at(F.split(F.col("_f"), ","), -1)))
    by_fold = (
        ports.filter(F.col("port_code").isNotNull())
        .withColumn("_f", P.fold_name(F.col("port_name")))
        .groupBy("_f")
        .agg(P.sorted_codes().alias("fold_codes"))
    )
    prefixes = (
        ports.filter(F.col("port_code").isNotNull())
        .withColumn("_f", P.fold_name(F.col("port_name")))
        .select(country.alias("_country"), F.substring("port_code", 1, 2).alias("_prefix"))
        .groupBy("_country", "_prefix")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("_country")
        .agg(F.max_by("_prefix", F.struct("_n", "_prefix")).alias("country_prefix"))
    )
    out = names.withColumn("_country", country).join(by_fold, "_f", "left").join(prefixes, "_country", "left")
    single = F.size("fold_codes") == 1
    return out.select(
        "name",
        "rows",
        "workbooks",
        F.coalesce(F.col("fold_codes"), F.array().cast("array<string>")).alias("candidates"),
        F.when(single, F.col("fold_codes")[0]).alias("suggested_code"),
        F.when(single, F.lit("folded"))
        .when(F.col("fold_codes").isNotNull(), F.lit("ambiguous"))
        .when(F.col("country_prefix").isNotNull(), F.lit("country"))
        .alias("method"),
        "country_prefix",
    )


def misspelt_port_names(spark: SparkSession, folder: str, edits: int = 2) -> DataFrame:
    """Lookup names that an uncoded place name was probably meant to be.

    Case, edge spaces and Unicode composition don't count as errors. Every
    lookup name within ``edits`` typing errors is listed.
    """
    ship_package(spark)
    ports = T.port_lookup(spark, folder)
    unknown = P.unknown_port_names(kept(spark, folder), ports)
    names = unknown.groupBy("name").agg(F.sum("rows").cast("long").alias("rows")).withColumn("folded", P.fold_name(F.col("name")))
    names = staged(names, "uncoded-names")
    known = ports.groupBy("port_name").agg(P.sorted_codes().alias("codes"))
    known = staged(known.withColumn("known", P.fold_name(F.col("port_name"))), "known-names")
    pairs = similar_names(names, known.select(F.col("known").alias("folded")), edits)
    return names.join(pairs, "folded").join(known, "known").select("name", "port_name", "edits", "codes", "rows")
