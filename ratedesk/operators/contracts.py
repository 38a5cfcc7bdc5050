"""Contract details of rate sheets: current version, amendments, history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CONTRACT_FIELDS = ["customer", "carrier", "contract_number"]
VERSION_FIELDS = ["customer", "carrier", "contract_number", "received_at"]


def _precedence():
    """Ascending sort key whose minimum is the current row of a workbook.

    Latest received_at first; ties to the smallest contract number, then
    customer, then carrier, nulls last. Times compare as stored, whatever the
    session's time zone.
    """
    return F.struct(
        F.expr("timestamp_ntz'9999-12-31 00:00:00' - cast(received_at as timestamp_ntz)").alias("t"),
        F.col("contract_number").isNull().alias("n1"),
        F.col("contract_number").alias("v1"),
        F.col("customer").isNull().alias("n2"),
        F.col("customer").alias("v2"),
        F.col("carrier").isNull().alias("n3"),
        F.col("carrier").alias("v3"),
    )


def current_contracts(headers: DataFrame) -> DataFrame:
    """One row per workbook: its current contract row and number of versions."""
    best = F.min(F.struct(_precedence().alias("k"), *[F.col(c) for c in VERSION_FIELDS]))
    agg = headers.groupBy("workbook_id").agg(
        best.alias("_cur"),
        F.count_distinct(F.struct(*VERSION_FIELDS)).alias("versions"),
    )
    return agg.select(
        "workbook_id",
        *[F.col(f"_cur.{c}").alias(c) for c in VERSION_FIELDS],
        F.col("versions").cast("long"),
    )


def contract_amendments(headers: DataFrame) -> DataFrame:
    """Workbooks whose contract details came in two or more distinct versions."""
    cur = current_contracts(headers).select("workbook_id", F.col("contract_number").alias("current"), "versions")
    agg = headers.groupBy("workbook_id").agg(
        F.array_sort(F.collect_set("contract_number")).alias("contract_numbers"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return (
        agg.join(cur, "workbook_id")
        .filter(F.col("versions") >= 2)
        .select("workbook_id", "versions", "contract_numbers", "current", "first_received", "last_received")
    )


def contract_versions(headers: DataFrame) -> DataFrame:
    """Distinct versions of each workbook, ordered as the current-row rule orders them.

    Adds ``valid_from``/``valid_to`` (next version's received_at) and ``is_current``.
    Versions of one workbook are few, so a window per workbook is bounded.
    """
    versions = headers.select("workbook_id", *VERSION_FIELDS).distinct()
    w = Window.partitionBy("workbook_id").orderBy(F.col("_k").desc())
    ordered = versions.withColumn("_k", _precedence())
    return ordered.select(
        "workbook_id",
        *CONTRACT_FIELDS,
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def attach_contract(df: DataFrame, current: DataFrame, fields: list[str] = CONTRACT_FIELDS) -> DataFrame:
    """Stamp each row with its workbook's current contract fields (null when none)."""
    return df.join(current.select("workbook_id", *fields), "workbook_id", "left")


def merge_contract_history(history: DataFrame | None, delivery: DataFrame) -> DataFrame:
    """The stored history after merging one delivery of contract rows.

    Only workbooks named in the delivery are recomputed: their stored versions
    and the delivered rows are re-ordered, which closes the previous current
    version (its ``valid_to`` becomes the new version's ``received_at``).
    Other workbooks' rows pass through unchanged.
    """
    delivered = delivery.select("workbook_id", *VERSION_FIELDS)
    if history is None:
        return contract_versions(delivered)
    touched = delivered.select("workbook_id").distinct()
    stored = history.select(
        "workbook_id", *CONTRACT_FIELDS, F.col("valid_from").alias("received_at")
    ).join(touched, "workbook_id", "left_semi")
    recomputed = contract_versions(stored.unionByName(delivered))
    untouched = history.join(touched, "workbook_id", "left_anti")
    return untouched.unionByName(recomputed.select(*history.columns))
