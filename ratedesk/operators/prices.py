"""Price-cell operators: normalised text, token splits, currency votes.

All work is expressed with the column functions of ``ratedesk.functions`` so a
plan stays inside generated code; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratedesk import schema as S
from ratedesk.functions import prices as P


def price_cells(df: DataFrame, cells: dict[str, str] = S.PRICE_CELLS, keep: list[str] | None = None) -> DataFrame:
    """Unpivot price columns into rows ``(..., equipment, raw)``."""
    keep = keep if keep is not None else ["workbook_id", "row_idx"]
    stack = F.explode(
        F.array(*[F.struct(F.lit(label).alias("equipment"), F.col(c).alias("raw")) for c, label in cells.items()])
    ).alias("_cell")
    return df.select(*keep, stack).select(*keep, "_cell.equipment", "_cell.raw")


def normalize_cells(df: DataFrame) -> DataFrame:
    """``text``: the cell with white space collapsed and trimmed, null as 'nan'."""
    return df.withColumn("text", P.normalized_text(F.col("raw")))


def split_money(df: DataFrame, profile: str = "coded", strict: bool = False) -> DataFrame:
    """Add ``amount`` and ``currency`` read from ``raw`` under a rule profile.

    Unreadable amounts are null, or stop the query with ``strict``.
    """
    parse = P.coded_price if profile == "coded" else P.spec_price
    parsed = parse(F.col("raw"), strict)
    return df.withColumn("_p", parsed).select(
        *[c for c in df.columns], F.col("_p.amount").alias("amount"), F.col("_p.currency").alias("currency")
    )


def price_struct(profile: str = "coded"):
    """``struct<currency, 20DC, 40DC, 40HC>`` of a rate row's three kept cells."""
    parse = P.coded_price if profile == "coded" else P.spec_price
    vote = P.majority_currency_coded if profile == "coded" else P.majority_currency_spec
    p20, p40, p40h = (parse(F.col(c)) for c in S.KEPT_EQUIPMENT)
    return F.struct(
        vote(p20["currency"], p40["currency"], p40h["currency"]).alias("currency"),
        p20["amount"].alias("20DC"),
        p40["amount"].alias("40DC"),
        p40h["amount"].alias("40HC"),
    )


def expand_prices(df: DataFrame, profile: str = "coded", keep: list[str] | None = None, strict: bool = False) -> DataFrame:
    """Replace the price cells by one currency and three container amounts.

    45HDRY is dropped; amounts are never converted between currencies. Unreadable
    amounts are null, or stop the query with ``strict``.
    """
    keep = keep if keep is not None else [c for c in df.columns if c not in S.PRICE_CELLS]
    parse = P.coded_price if profile == "coded" else P.spec_price
    vote = P.majority_currency_coded if profile == "coded" else P.majority_currency_spec
    # The cells are parsed once, in a list that the vote reads several times. Filters
    # on the prices stay above the ``inline``; pushed below it, each of them would
    # parse the cells again.
    parsed = F.transform(F.array(*[F.col(c) for c in S.KEPT_EQUIPMENT]), lambda c: parse(c, strict))
    price = lambda p: F.struct(
        vote(*[p[i]["currency"] for i in range(3)]).alias("currency"), *[p[i]["amount"].alias(m) for i, m in enumerate(S.MEASURES[1:])]
    )
    return df.select(*keep, F.inline(F.transform(F.array(parsed), price)))


def zero_priced(prefix: str = "") -> "F.Column":
    """A row whose kept cells hold an explicit zero and no non-zero amount."""
    parsed = [P.spec_price(F.col(c)) for c in S.KEPT_EQUIPMENT]
    any_zero = parsed[0]["zero"] | parsed[1]["zero"] | parsed[2]["zero"]
    no_amount = parsed[0]["amount"].isNull() & parsed[1]["amount"].isNull() & parsed[2]["amount"].isNull()
    return any_zero & no_amount
