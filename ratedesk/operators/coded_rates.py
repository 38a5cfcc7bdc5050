"""Rate rows with everything a rate database needs, one row each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratedesk import schema as S
from ratedesk.operators.contracts import CONTRACT_FIELDS
from ratedesk.operators.lanes import lane_thc_spec
from ratedesk.operators.ports import sorted_codes
from ratedesk.operators.prices import expand_prices

CODED_RATES_DDL = (
    "source string, workbook_id bigint, row_idx bigint, customer string, carrier string, contract_number string, "
    "valid_from date, valid_to date, origin string, origin_codes array<string>, destination string, "
    "destination_codes array<string>, commodity string, thc_used string, charge string, currency string, "
    "`20DC` double, `40DC` double, `40HC` double"
)


def coded_rates(source: str, kept: DataFrame, lookup: DataFrame, contracts: DataFrame) -> DataFrame:
    """Each kept row with its contract, strict prices, terminal handling and port codes.

    ``contracts`` has one row per sheet. ``lookup`` lists port names and codes,
    per ``workbook_id`` if it has that column. All codes of a name stand in one
    array, so no row is repeated or lost.
    """
    rows = expand_prices(kept, "spec", keep=["row_idx", *S.LANE, "charge"])
    lanes = lane_thc_spec(kept).select(*[F.col(c).alias(f"_{c}") for c in S.LANE], "thc_used")
    rows = rows.join(lanes, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in S.LANE], "left")
    rows = rows.join(contracts.select("workbook_id", *CONTRACT_FIELDS), "workbook_id", "left")
    scope = ["workbook_id"] if "workbook_id" in lookup.columns else []
    codes = lookup.groupBy(*scope, "port_name").agg(sorted_codes().alias("_codes"))
    for end in ("origin", "destination"):
        rows = rows.join(codes.withColumnsRenamed({"port_name": end, "_codes": f"_{end}_codes"}), [*scope, end], "left")
    none = F.array().cast("array<string>")
    return rows.select(
        F.lit(source).alias("source"), "workbook_id", "row_idx", *CONTRACT_FIELDS,
        F.col("effective_date").alias("valid_from"), F.col("expiry_date").alias("valid_to"),
        "origin", F.coalesce("_origin_codes", none).alias("origin_codes"),
        "destination", F.coalesce("_destination_codes", none).alias("destination_codes"),
        "commodity", "thc_used", "charge", *S.MEASURES,
    )
