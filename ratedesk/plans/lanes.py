"""Jobs over lanes and charges of kept rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratedesk import schema as S
from ratedesk.functions.codes import inclusive_tokens
from ratedesk.operators import lanes as L
from ratedesk.operators.prices import expand_prices, price_struct
from ratedesk.plans.common import kept

KEY = ["workbook_id", "row_idx"]


def any_amount(p: Column) -> Column:
    return p["20DC"].isNotNull() | p["40DC"].isNotNull() | p["40HC"].isNotNull()


def lane_index(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lanes per sheet, numbered by first appearance, with row counts."""
    return L.lane_index(kept(spark, folder))


def lane_thc(spark: SparkSession, folder: str) -> DataFrame:
    """Coded THC label per lane from its OHC and DHC row counts."""
    return L.lane_thc(kept(spark, folder))


def lane_thc_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Spec THC label per lane from inclusive lists and zero-priced rows."""
    return L.lane_thc_spec(kept(spark, folder))


def inclusive_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept row's inclusive codes, repaired for zero-priced OHC/DHC rows."""
    return L.inclusive_codes(kept(spark, folder))


def thc_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Lanes whose coded and spec THC labels differ."""
    return L.thc_disagreements(kept(spark, folder))


def unpriced_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Lanes with no usable base ocean freight price."""
    k = kept(spark, folder).withColumn("_p", price_struct("spec"))
    is_bas = F.col("charge") == "BAS"
    lanes = k.groupBy(*S.LANE).agg(
        F.sum(F.when(is_bas, 1).otherwise(0)).cast("long").alias("bas_rows"),
        F.count(F.lit(1)).alias("rows"),
        F.bool_or(F.coalesce(is_bas & any_amount(F.col("_p")), F.lit(False))).alias("_priced"),
    )
    return lanes.filter(~F.col("_priced")).select(*S.LANE, "bas_rows", "rows")


def charge_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Charge codes after filtering, with where each first appears."""
    agg = kept(spark, folder).filter(F.col("charge").isNotNull()).groupBy("charge").agg(
        F.min(F.struct("workbook_id", "row_idx")).alias("_first"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("workbook_id").cast("long").alias("workbooks"),
    )
    return agg.select(
        "charge",
        F.col("_first.workbook_id").alias("first_workbook"),
        F.col("_first.row_idx").alias("first_row"),
        "rows",
        "workbooks",
    )


def charges_with_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Per sheet and glossary charge: rows, rows with a non-zero price, kept."""
    k = kept(spark, folder).filter(F.col("charge").isin(S.GLOSSARY)).withColumn("_p", price_struct("spec"))
    agg = k.groupBy("workbook_id", "charge").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(any_amount(F.col("_p")), 1).otherwise(0)).cast("long").alias("priced_rows"),
    )
    return agg.withColumn("kept", F.col("priced_rows") > 0)


def charge_slice(spark: SparkSession, folder: str, charge: str = "OHC") -> DataFrame:
    """One charge's kept rows as lane key plus four prefixed coded price columns."""
    rows = kept(spark, folder).filter(F.col("charge") == charge)
    prefix = charge.lower()
    priced = expand_prices(rows, "coded", keep=[*KEY, *S.LANE[1:]])
    return priced.select(
        "workbook_id",
        "row_idx",
        *S.LANE[1:],
        *[F.col(m).alias(f"{prefix}_{m.lower()}") for m in S.MEASURES],
    )


def inclusive_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Kept rows priced for a code their own inclusive list says is included."""
    k = kept(spark, folder).filter(
        F.col("charge").isin(S.GLOSSARY)
        & F.array_contains(inclusive_tokens(F.col("inclusive_surcharges")), F.col("charge"))
    )
    priced = expand_prices(k, "spec", keep=[*KEY, "charge"])
    return priced.filter(F.col("20DC").isNotNull() | F.col("40DC").isNotNull() | F.col("40HC").isNotNull())


def _sum_skip_null(values: Column) -> Column:
    """Sum of an array, nulls skipped, null when every element is null."""
    return F.aggregate(
        values,
        F.lit(None).cast("double"),
        lambda acc, x: F.when(x.isNull(), acc).when(acc.isNull(), x).otherwise(acc + x),
    )


def all_in_price(spark: SparkSession, folder: str) -> DataFrame:
    """Per lane and currency: the sum of its unambiguous glossary charges.

    Per (lane, charge) the distinct price tuples are gathered; a charge with
    two or more is ambiguous. Per lane the charge entries (at most 18) are
    combined with array functions, so no join on nullable lane keys is needed.
    """
    k = kept(spark, folder).filter(F.col("charge").isin(S.GLOSSARY)).withColumn("_p", price_struct("spec"))
    per_charge = k.groupBy(*S.LANE, "charge").agg(F.collect_set("_p").alias("tuples"))
    per_lane = per_charge.groupBy(*S.LANE).agg(
        F.collect_list(F.struct("charge", "tuples")).alias("entries")
    )
    currencies = F.array_distinct(
        F.filter(
            F.flatten(F.transform("entries", lambda e: F.transform(e["tuples"], lambda t: t["currency"]))),
            lambda c: c.isNotNull(),
        )
    )
    ambiguous = F.exists("entries", lambda e: F.size(e["tuples"]) >= 2)
    lanes = per_lane.select(
        *S.LANE,
        "entries",
        ambiguous.alias("_ambiguous"),
        F.size(currencies).alias("_n_cur"),
        F.explode(currencies).alias("currency"),
    )
    chosen = F.filter(
        "entries",
        lambda e: (F.size(e["tuples"]) == 1) & (e["tuples"][0]["currency"] == F.col("currency")),
    )
    def measure(m: str):
        return lambda e: e["tuples"][0][m]

    totals = [
        _sum_skip_null(F.transform(chosen, measure(m))).alias(f"total_{m.lower()}") for m in ("20DC", "40DC", "40HC")
    ]
    return lanes.select(
        *S.LANE,
        "currency",
        F.array_sort(F.transform(chosen, lambda e: e["charge"])).alias("charges"),
        *totals,
        (~F.col("_ambiguous") & (F.col("_n_cur") == 1)).alias("complete"),
    )


def overlapping_validity(spark: SparkSession, folder: str, bucket_days: int = 30) -> DataFrame:
    """Pairs of rows quoting one route and charge for overlapping, different periods.

    A range join: rows are reduced to distinct periods per route and charge,
    each period is placed in every ``bucket_days`` bucket it touches, and
    periods are paired only within shared buckets (counted once, in the bucket
    holding the later start). Rows are joined back to the overlapping period
    pairs, so no candidate pair of rows is formed unless its periods overlap.
    """
    group = ["workbook_id", "origin", "destination", "commodity", "charge"]
    rows = kept(spark, folder).filter(
        F.col("effective_date").isNotNull()
        & F.col("expiry_date").isNotNull()
        & (F.col("effective_date") <= F.col("expiry_date"))
        & F.col("origin").isNotNull()
        & F.col("destination").isNotNull()
        & F.col("commodity").isNotNull()
        & F.col("charge").isNotNull()
    ).select(*group, "row_idx", "effective_date", "expiry_date", price_struct("spec").alias("_p"))

    epoch = F.lit("1970-01-01").cast("date")

    def bucket(c):
        return F.floor(F.datediff(F.col(c), epoch) / bucket_days)

    periods = rows.select(*group, "effective_date", "expiry_date").distinct()
    spread = periods.withColumn(
        "_b", F.explode(F.sequence(bucket("effective_date"), bucket("expiry_date")))
    )
    a = spread.select(*group, "_b", F.col("effective_date").alias("a_from"), F.col("expiry_date").alias("a_to"))
    b = spread.select(*group, "_b", F.col("effective_date").alias("b_from"), F.col("expiry_date").alias("b_to"))
    later = F.greatest(F.col("a_from"), F.col("b_from"))
    pairs = (
        a.join(b, [*group, "_b"])
        .filter(
            (F.struct("a_from", "a_to") < F.struct("b_from", "b_to"))
            & (later <= F.least(F.col("a_to"), F.col("b_to")))
            & (F.floor(F.datediff(later, epoch) / bucket_days) == F.col("_b"))
        )
        .drop("_b")
    )
    ra = rows.select(*group, F.col("effective_date").alias("a_from"), F.col("expiry_date").alias("a_to"),
                     F.col("row_idx").alias("ra"), F.col("_p").alias("pa"))
    rb = rows.select(*group, F.col("effective_date").alias("b_from"), F.col("expiry_date").alias("b_to"),
                     F.col("row_idx").alias("rb"), F.col("_p").alias("pb"))
    joined = pairs.join(ra, [*group, "a_from", "a_to"]).join(rb, [*group, "b_from", "b_to"])
    return joined.select(
        "workbook_id",
        F.least("ra", "rb").alias("row_a"),
        F.greatest("ra", "rb").alias("row_b"),
        "origin",
        "destination",
        "charge",
        F.greatest("a_from", "b_from").alias("overlap_from"),
        F.least("a_to", "b_to").alias("overlap_to"),
        F.col("pa").eqNullSafe(F.col("pb")).alias("same_price"),
    )
