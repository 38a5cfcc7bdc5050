"""Port-name operators: code lookups, ambiguous and variant names, clusters.

The central port lookup is a reference table of fixed size (about a thousand
names), so joins against it are left to Catalyst, which broadcasts it after
checking its size. Name folding needs Unicode normalisation, which Spark SQL
lacks; it runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ratedesk.session import ship_package


@F.pandas_udf(StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """NFC form, trimmed of white space, fully case-folded."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().casefold())


def attach_port_codes(df: DataFrame, ports: DataFrame, name_col: str, code_col: str) -> DataFrame:
    """Left-join port codes by exact name; a repeated name fans out, no match gives null."""
    lookup = ports.select(F.col("port_name").alias("_pn"), F.col("port_code").alias(code_col))
    return df.join(lookup, df[name_col] == lookup["_pn"], "left").drop("_pn")


def lane_port_codes(lanes: DataFrame, ports: DataFrame) -> DataFrame:
    with_origin = attach_port_codes(lanes, ports, "origin", "origin_code")
    return attach_port_codes(with_origin, ports, "destination", "destination_code")


def sorted_codes(col: str = "port_code") -> Column:
    """Sorted distinct non-null codes of a group (code-point order)."""
    return F.array_sort(F.collect_set(col))


def ambiguous_port_names(ports: DataFrame) -> DataFrame:
    agg = ports.groupBy("port_name").agg(sorted_codes().alias("codes"), F.count(F.lit(1)).alias("rows"))
    return agg.filter(F.size("codes") >= 2)


def port_name_variants(ports: DataFrame) -> DataFrame:
    ship_package(ports.sparkSession)
    names = ports.select("port_name").distinct().withColumn("folded", fold_name(F.col("port_name")))
    counts = names.groupBy("folded").agg(F.count(F.lit(1)).alias("variants"))
    return names.join(counts.filter(F.col("variants") >= 2), "folded").select("port_name", "folded", "variants")


def unknown_port_names(kept: DataFrame, ports: DataFrame) -> DataFrame:
    """Origin/destination names used by kept rows that no lookup name equals exactly."""
    roles = F.explode(
        F.array(
            F.struct(F.lit("origin").alias("role"), F.col("origin").alias("name")),
            F.struct(F.lit("destination").alias("role"), F.col("destination").alias("name")),
        )
    ).alias("_r")
    used = (
        kept.select("workbook_id", roles)
        .select("workbook_id", "_r.role", "_r.name")
        .filter(F.col("name").isNotNull())
        .groupBy("workbook_id", "role", "name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known = ports.select(F.col("port_name").alias("name")).distinct()
    return used.join(known, "name", "left_anti").select("workbook_id", "role", "name", "rows")
