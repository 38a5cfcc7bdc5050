"""The import report of raw workbooks, from what each workbook says itself.

Contract details come from the workbook's preamble, port codes from its Lookups
sheet and the places of the charge columns from its Final Import header, so no
central table is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratedesk import schema as S
from ratedesk.operators.cleaning import filter_rates, resolve_ports
from ratedesk.operators.lanes import lane_thc_spec
from ratedesk.operators.prices import expand_prices

#: Report columns of a lane, with the header text each one has in an import template.
LANE_COLUMNS = dict(
    zip(
        [
            "valid_from", "valid_to", "origin_name", "origin_code", "destination_name", "destination_code",
            "customer", "carrier", "contract_number", "commodity", "thc_used",
        ],
        S.REPORT_LEADING,
        strict=True,
    )
)


def workbook_import(rates: DataFrame, preamble: DataFrame, lookups: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per lane, port-code pair, charge and distinct price.

    ``rates`` are typed rate rows, ``lookups`` the workbooks' own distinct name
    and code pairs, ``headers`` their ``_header`` cells. ``column_no`` is the
    place of the charge's first column in the header, null where it has none. A
    lane without any price gives one row per code pair.
    """
    kept = resolve_ports(filter_rates(rates))
    priced = expand_prices(kept.filter("charge is not null"), "spec", keep=[*S.LANE, "charge"])
    prices = priced.filter(F.coalesce("20DC", "40DC", "40HC").isNotNull()).distinct().withColumnsRenamed({c: f"_{c}" for c in S.LANE})
    lanes = lane_thc_spec(kept).join(preamble, "workbook_id", "left").join(headers, "workbook_id", "left")
    for end in ("origin", "destination"):
        codes = lookups.select("workbook_id", F.col("port_name").alias(end), F.col("port_code").alias(f"{end}_code"))
        lanes = lanes.join(codes, ["workbook_id", end], "left")
    place = F.array_position("_header", F.concat("charge", F.lit(", currency")))
    return lanes.join(prices, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in S.LANE], "left").select(
        "workbook_id",
        F.col("effective_date").alias("valid_from"),
        F.col("expiry_date").alias("valid_to"),
        F.col("origin").alias("origin_name"),
        "origin_code",
        F.col("destination").alias("destination_name"),
        "destination_code",
        "customer",
        "carrier",
        "contract_number",
        "commodity",
        "thc_used",
        "charge",
        F.nullif(place, F.lit(0)).cast("int").alias("column_no"),
        *S.MEASURES,
    )


def _csv_cell(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[",\r\n]'), quoted).otherwise(text), F.lit(""))


def template_lines(report: DataFrame, headers: DataFrame) -> DataFrame:
    """The report as CSV lines under each workbook's own header: ``workbook_id``, ``line_no``, ``line``.

    The n-th line of a lane and code pair holds the n-th price of each charge,
    so every price stands once. Charges and fields without a column are left
    out, and a repeated column is filled at its first place only. ``line_no`` is
    0 for the header and rises with n. A workbook without a header has no lines.
    """
    lane = ["workbook_id", *LANE_COLUMNS]
    value = lambda c: F.col(c).cast("string").alias("value")
    cells = F.array(*[F.struct(F.concat("charge", F.lit(f", {m}")).alias("name"), value(m)) for m in S.MEASURES])
    charges = report.groupBy(*lane, "charge").agg(F.sort_array(F.collect_list(F.when(F.col("column_no").isNotNull(), F.struct(*S.MEASURES)))).alias("_prices"))
    numbered = charges.select(*lane, "charge", F.posexplode_outer("_prices").alias("_n", "_price")).select(*lane, "charge", "_n", "_price.*")
    lines = numbered.groupBy(*lane, F.coalesce("_n", F.lit(0)).alias("_n")).agg(
        F.flatten(F.collect_list(F.when(F.col("_n").isNotNull(), cells))).alias("_cells")
    )
    fields = F.array(*[F.struct(F.lit(name).alias("name"), value(c)) for c, name in LANE_COLUMNS.items()])
    named = lines.select("workbook_id", (F.col("_n") + 1).alias("line_no"), F.map_from_entries(F.concat(fields, "_cells")).alias("_values"))
    known = headers.filter("_header is not null")
    under = F.transform(
        "_header",
        lambda name, at: F.when(F.array_position("_header", name) == at + 1, F.try_element_at("_values", name)),
    )
    line = lambda values: F.array_join(F.transform(values, _csv_cell), ",").alias("line")
    # A null row stands for the header, so that header and lines are dealt to tasks together.
    first = known.select("workbook_id", F.lit(0).alias("line_no"), F.lit(None).cast(named.schema["_values"].dataType).alias("_values"))
    # Lines outgrow what their size estimate says, so they must not be sent to every task; the headers may be held.
    rows = first.union(named).join(known.hint("shuffle_hash"), "workbook_id")
    return rows.select("workbook_id", "line_no", F.when(F.col("line_no") == 0, F.col("_header")).otherwise(under).alias("_row")).select("workbook_id", "line_no", line("_row"))
