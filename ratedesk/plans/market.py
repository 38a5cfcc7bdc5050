"""Market views over kept rates: prices in force, spreads, changes, coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratedesk import schema as S
from ratedesk.functions.codes import inclusive_tokens
from ratedesk.operators.bundles import bundle_rules, code_set, counted_sets, missing_codes
from ratedesk.operators.calendar import in_force
from ratedesk.operators.cleaning import ROW_KEY
from ratedesk.operators.contracts import CONTRACT_FIELDS, attach_contract
from ratedesk.operators.effects import with_expected
from ratedesk.operators.lanes import lane_thc_spec
from ratedesk.operators.levels import level_shifts
from ratedesk.operators.overlap import similar_sets
from ratedesk.operators.prices import expand_prices
from ratedesk.operators.revisions import entry_changes, previous_sheets
from ratedesk.operators.routes import cheapest_paths
from ratedesk.plans.common import current, kept, with_carrier
from ratedesk.plans.reports import base_rates
from ratedesk.session import new_output_dir, staged
from ratedesk.sources import tables as T

DEFAULT_DAY = "2026-01-15"


def _day(day: str | dt.date):
    return F.lit(str(day)).cast("date")


def rates_valid_on(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Kept glossary-charge rates in force on ``day``, with carrier and strict prices."""
    d = _day(day)
    rows = kept(spark, folder).filter(
        F.col("charge").isin(S.GLOSSARY) & (F.col("effective_date") <= d) & (d <= F.col("expiry_date"))
    )
    priced = expand_prices(rows, "spec", keep=["workbook_id", "row_idx", "origin", "destination", "charge"])
    return with_carrier(priced, spark, folder).select(
        "workbook_id", "row_idx", "carrier", "origin", "destination", "charge", *S.MEASURES
    )


GROUP = ["origin_code", "destination_code", "currency"]


def _coded_base(spark: SparkSession, folder: str) -> DataFrame:
    return base_rates(spark, folder).filter(
        F.col("origin_code").isNotNull() & F.col("destination_code").isNotNull() & F.col("currency").isNotNull()
    )


def lane_price_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per coded port pair and currency: offers and the spread of high-cube prices."""
    offers = _coded_base(spark, folder).select(*GROUP, "workbook_id", "row_idx", "40HC").distinct()
    return offers.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_distinct("workbook_id").cast("long").alias("workbooks"),
        F.count("40HC").alias("priced"),
        F.min("40HC").alias("min_40hc"),
        F.max("40HC").alias("max_40hc"),
        F.avg("40HC").alias("avg_40hc"),
    )


def cheapest_base_rate(spark: SparkSession, folder: str) -> DataFrame:
    """The cheapest base offers per coded port pair and currency; ties all appear."""
    offers = (
        _coded_base(spark, folder)
        .filter(F.col("40HC").isNotNull())
        .select(*GROUP, "workbook_id", "row_idx", "effective_date", "expiry_date", "40HC")
        .distinct()
    )
    best = offers.groupBy(*GROUP).agg(F.min("40HC").alias("_min"))
    cheapest = offers.join(best, GROUP).filter(F.col("40HC") == F.col("_min"))
    return with_carrier(cheapest, spark, folder).select(
        *GROUP, "workbook_id", "row_idx", "carrier", "effective_date", "expiry_date", "40HC"
    )


ROUTE = ["carrier", "origin", "destination"]


def _carrier_bas(spark: SparkSession, folder: str) -> DataFrame:
    rows = kept(spark, folder).filter(
        (F.col("charge") == "BAS")
        & F.col("effective_date").isNotNull()
        & F.col("origin").isNotNull()
        & F.col("destination").isNotNull()
    )
    return with_carrier(rows, spark, folder).filter(F.col("carrier").isNotNull())


def rate_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How each carrier's base high-cube rate on a route moves between validity starts.

    Rows are first reduced to one price per route, currency and start date, so
    the window per route only orders distinct start dates.
    """
    rows = expand_prices(_carrier_bas(spark, folder), "spec", keep=[*ROUTE, "effective_date"])
    prices = (
        rows.filter(F.col("currency").isNotNull() & F.col("40HC").isNotNull())
        .groupBy(*ROUTE, "currency", "effective_date")
        .agg(F.min("40HC").alias("new_40hc"))
    )
    w = Window.partitionBy(*ROUTE, "currency").orderBy("effective_date")
    steps = prices.select(
        *ROUTE,
        "currency",
        F.lag("effective_date").over(w).alias("prev_from"),
        F.col("effective_date").alias("valid_from"),
        F.lag("new_40hc").over(w).alias("prev_40hc"),
        "new_40hc",
    ).filter(F.col("prev_from").isNotNull())
    return steps.withColumn(
        "change_pct", (F.col("new_40hc") - F.col("prev_40hc")) / F.col("prev_40hc") * 100
    )


def validity_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Uncovered days between a carrier's first and last base validity on a route.

    Distinct periods per route are sorted by start; a gap opens where a start
    lies more than one day after every earlier period has expired.
    """
    periods = (
        _carrier_bas(spark, folder)
        .filter(F.col("expiry_date").isNotNull() & (F.col("effective_date") <= F.col("expiry_date")))
        .select(*ROUTE, "effective_date", "expiry_date")
        .distinct()
    )
    w = Window.partitionBy(*ROUTE).orderBy("effective_date", "expiry_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    covered = periods.withColumn("_until", F.max("expiry_date").over(w))
    gaps = covered.filter(F.col("effective_date") > F.date_add(F.col("_until"), 1)).select(
        *ROUTE,
        F.date_add(F.col("_until"), 1).alias("gap_from"),
        F.date_sub(F.col("effective_date"), 1).alias("gap_to"),
    )
    return gaps.withColumn("days", (F.datediff("gap_to", "gap_from") + 1).cast("int"))


def carrier_lane_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier: sheets, routes, origins, destinations and rows among kept rates."""
    rows = with_carrier(kept(spark, folder), spark, folder)
    route = F.when(F.col("origin").isNotNull() & F.col("destination").isNotNull(), F.struct("origin", "destination"))
    return rows.groupBy("carrier").agg(
        F.count_distinct("workbook_id").cast("long").alias("workbooks"),
        F.count_distinct(route).cast("long").alias("routes"),
        F.count_distinct("origin").cast("long").alias("origins"),
        F.count_distinct("destination").cast("long").alias("destinations"),
        F.count(F.lit(1)).alias("rows"),
    )


def expiring_contracts(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, window_days: int = 30) -> DataFrame:
    """Sheets whose kept rates all expire within ``window_days`` after ``day``."""
    d = _day(day)
    last = (
        kept(spark, folder)
        .filter(F.col("expiry_date").isNotNull())
        .groupBy("workbook_id")
        .agg(F.max("expiry_date").alias("last_expiry"))
        .filter((F.col("last_expiry") >= d) & (F.col("last_expiry") <= F.date_add(d, window_days)))
    )
    return last.join(current(spark, folder), "workbook_id", "left").select(
        "workbook_id",
        "customer",
        "carrier",
        "contract_number",
        "last_expiry",
        F.datediff("last_expiry", d).cast("int").alias("days_left"),
    )


def charge_price_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of high-cube prices per charge and currency.

    ``percentile_approx`` keeps a mergeable summary per group, so groups are
    combined map-side and no group's values are gathered in one place.
    """
    rows = expand_prices(
        kept(spark, folder).filter(F.col("charge").isin(S.GLOSSARY)), "spec", keep=["charge"]
    ).filter(F.col("currency").isNotNull() & F.col("40HC").isNotNull())
    q = F.percentile_approx("40HC", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("charge", "currency").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select(
        "charge", "currency", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_lane_counts(spark: SparkSession, folder: str, lg_config_k: int = 12) -> DataFrame:
    """Per carrier: exact rows, and HyperLogLog estimates of distinct lanes and routes.

    Keys are rendered as JSON so that null parts stay distinguishable; sketches
    merge map-side, so a carrier's rows are never gathered in one task.
    """
    rows = with_carrier(kept(spark, folder), spark, folder)
    lane_key = F.to_json(F.struct(*S.LANE))
    route_key = F.to_json(F.struct("origin", "destination"))
    return rows.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(lane_key, lg_config_k)).alias("approx_lanes"),
        F.hll_sketch_estimate(F.hll_sketch_agg(route_key, lg_config_k)).alias("approx_routes"),
    )


def _coded_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Dated base rates with both port codes, a currency and a high-cube price, once per port pair."""
    needed = ["origin_code", "destination_code", "currency", "40HC"]
    rows = base_rates(spark, folder).dropna(subset=needed).filter("effective_date <= expiry_date")
    return rows.select("workbook_id", "row_idx", *needed, "effective_date", "expiry_date").distinct()


def _monthly_index(offers: DataFrame) -> DataFrame:
    months = F.expr("sequence(trunc(effective_date, 'month'), trunc(expiry_date, 'month'), interval 1 month)")
    series = ["origin_code", "destination_code", "currency"]
    index = offers.withColumn("month", F.explode(months)).groupBy(*series, "month").agg(
        F.count(F.lit(1)).alias("rates"), F.count_distinct("workbook_id").alias("workbooks"), F.median("40HC").alias("median_40hc")
    )
    before = Window.partitionBy(*series).orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    return index.withColumn("prev_median_40hc", F.when(follows, F.lag("median_40hc").over(before)))


def market_rate_index(spark: SparkSession, folder: str) -> DataFrame:
    """Median base freight in force per coded port pair, currency and month, with the month before."""
    return _monthly_index(_coded_offers(spark, folder))


def contract_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Each sheet's base freight against the market of the month in which its rates start.

    Only months with two or more sheets and a positive median compare.
    """
    offers = _coded_offers(spark, folder)
    market = _monthly_index(offers).filter("workbooks >= 2 and median_40hc > 0")
    market = market.select("origin_code", "destination_code", "currency", "month", "median_40hc")
    compared = offers.withColumn("month", F.trunc("effective_date", "month")).join(market, ["origin_code", "destination_code", "currency", "month"], "left")
    sheets = compared.groupBy("workbook_id").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count("median_40hc").alias("compared"),
        F.count_if(F.col("40HC") > F.col("median_40hc")).alias("above"),
        F.avg(F.col("40HC") / F.col("median_40hc")).alias("avg_ratio"),
    )
    return attach_contract(sheets, current(spark, folder)).select(
        "workbook_id", *CONTRACT_FIELDS, "offers", "compared", "above", "avg_ratio"
    )


SERIES = ["customer", "carrier"]
SUBJECT = ["origin", "destination", "charge"]


def _contract_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Strict prices of kept rows with a charge, ports, and a known customer and carrier."""
    rows = kept(spark, folder).dropna(subset=SUBJECT)
    priced = expand_prices(rows, "spec", keep=["workbook_id", "row_idx", "effective_date", "expiry_date", *SUBJECT])
    return priced.join(current(spark, folder).select("workbook_id", *SERIES).dropna(), "workbook_id")


def rate_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The price in force for each customer, carrier, route and charge on every day.

    Where several rows are valid on a day, the one delivered last counts, then
    that of the largest sheet number, then the lowest in its sheet.
    """
    delivered = T.rate_lines(spark, folder).groupBy(*ROW_KEY).agg(F.max("received_at").alias("received_at"))
    offers = _contract_rates(spark, folder).dropna(subset=["effective_date", "expiry_date"]).join(delivered, ROW_KEY)
    return in_force(offers, [*SERIES, *SUBJECT], ["received_at", *ROW_KEY], S.MEASURES)


def sheet_revision_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Routes and charges that each new sheet adds, drops or reprices against its predecessor.

    The predecessor is the sheet that the same carrier sent the same customer before.
    """
    rates = _contract_rates(spark, folder).select("workbook_id", *SERIES, *SUBJECT, *S.MEASURES)
    rates = staged(rates, "contract-rates")
    received = T.rate_lines(spark, folder).groupBy("workbook_id").agg(F.min("received_at").alias("first_received"))
    sheets = rates.select("workbook_id", *SERIES).distinct().join(received, "workbook_id")
    entries = rates.select("workbook_id", *SUBJECT, *S.MEASURES).distinct()
    pairs = previous_sheets(sheets, SERIES)
    changes = entry_changes(entries, pairs, SUBJECT, S.MEASURES).join(pairs.select("workbook_id", *SERIES), "workbook_id")
    return changes.select("workbook_id", "prev_workbook_id", *SERIES, "change", *SUBJECT, *S.MEASURES)


def transshipment_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The cheapest way between two ports: directly, or over one or two others.

    All legs are base freight in one currency and valid on a common day.
    """
    legs = _coded_base(spark, folder).filter("`40HC` > 0 and effective_date <= expiry_date")
    legs = legs.select(*GROUP, F.col("40HC").alias("price"), F.col("effective_date").alias("valid_from"), F.col("expiry_date").alias("valid_to"))
    found = cheapest_paths(legs)
    return found.withColumnsRenamed({"total": "total_40hc", "direct": "direct_40hc"})


def thc_comparable_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Base freight offers with terminal handling at both ends added where they exclude it.

    A missing charge is taken from the offer's own lane if that quotes one price,
    else it is the median over all sheets for that port and currency.
    """
    rows = staged(kept(spark, folder), "kept-rates")
    priced = expand_prices(rows.filter(F.col("charge").isin("BAS", S.OHC, S.DHC)), "spec", keep=["row_idx", "charge", *S.LANE])
    priced = staged(priced.filter("currency is not null and `40HC` is not null"), "handling-prices")
    offers = priced.filter("charge = 'BAS'")
    handling = priced.filter("charge != 'BAS'")
    included = lane_thc_spec(rows)

    def joined(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
        return left.join(right, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left").drop(*[f"_{k}" for k in keys])

    offers = joined(offers, included.select(*S.LANE, "has_ohc", "has_dhc"), S.LANE)
    for end, code, flag in (("origin", S.OHC, "has_ohc"), ("destination", S.DHC, "has_dhc")):
        of_end = handling.filter(F.col("charge") == code)
        one = F.when(F.min("40HC") == F.max("40HC"), F.min("40HC")).alias("_own")
        offers = joined(offers, of_end.groupBy(*S.LANE, "currency").agg(one), [*S.LANE, "currency"])
        usual = of_end.filter(F.col(end).isNotNull()).groupBy(end, "currency").agg(F.median("40HC").alias("_usual"))
        offers = offers.join(usual, [end, "currency"], "left")
        price = F.when(F.col(flag), 0.0).otherwise(F.coalesce("_own", "_usual"))
        guessed = ~F.col(flag) & F.col("_own").isNull() & F.col("_usual").isNotNull()
        offers = offers.withColumn(f"{end}_thc", price).withColumn(f"_{end}_guessed", guessed).drop("_own", "_usual")
    total = F.col("40HC") + F.col("origin_thc") + F.col("destination_thc")
    return offers.select(
        *ROW_KEY, "origin", "destination", "currency", "40HC", "origin_thc", "destination_thc",
        total.alias("total_40hc"), (F.col("_origin_guessed") | F.col("_destination_guessed")).alias("estimated"),
    )


def expected_base_rate(spark: SparkSession, folder: str, factor: float = 2.0) -> DataFrame:
    """What each base freight offer should cost given its ports, carrier and month.

    Each currency is fitted on its own, on a logarithmic scale. Offers more than
    ``factor`` times above or below the expected price are ``outlier``.
    """
    offers = _coded_base(spark, folder).filter("effective_date is not null and `40HC` > 0")
    offers = with_carrier(offers, spark, folder).filter("carrier is not null")
    month = F.date_format("effective_date", "yyyy-MM").alias("_month")
    offers = offers.select(*ROW_KEY, *GROUP, "carrier", "40HC", month, F.log("40HC").alias("_log")).distinct()
    fitted = with_expected(offers, "currency", ["origin_code", "destination_code", "carrier", "_month"], "_log")
    fitted = fitted.withColumn("expected_40hc", F.exp("expected")).withColumn("ratio", F.col("40HC") / F.col("expected_40hc"))
    outlier = (F.col("ratio") > factor) | (F.col("ratio") < 1 / factor)
    return fitted.select(*ROW_KEY, *GROUP[:2], "carrier", "currency", "40HC", "expected_40hc", "ratio", outlier.alias("outlier"))


def charge_bundles(spark: SparkSession, folder: str, output: str | None = None, share: float = 0.01, confidence: float = 0.9) -> DataFrame:
    """Lanes whose quote lacks a charge that usually comes with the ones it has.

    A lane has a charge if it quotes it, at any price, or lists it as included.
    A rule needs its charges together in ``share`` of all lanes, and the further
    charge in ``confidence`` of these. The rules are written as a table under
    ``output`` (a fresh folder in the shared folder by default).
    """
    out = output or new_output_dir(spark, "charge_bundles")
    codes = S.GLOSSARY
    rows = kept(spark, folder).withColumn("_listed", inclusive_tokens(F.col("inclusive_surcharges")))
    has = lambda c: F.col("charge").eqNullSafe(F.lit(c)) | F.array_contains("_listed", c)
    lanes = staged(rows.select(*S.LANE, code_set(has, codes).alias("set")).groupBy(*S.LANE).agg(F.bit_or("set").alias("set")), "lane-charges")
    counts = counted_sets(lanes)
    rules = bundle_rules(counts, codes, share, confidence)
    name = lambda number: F.element_at(F.array(*[F.lit(c) for c in codes]), number + 1)
    held = F.filter(F.array(*[F.when(F.col("set").bitwiseAND(1 << i) != 0, c) for i, c in enumerate(codes)]), lambda c: c.isNotNull())
    rules.withColumn("charges", held).withColumn("further_charge", name(F.col("further"))).write.parquet(f"{out}/rules")
    rules = spark.read.parquet(f"{out}/rules").select(*rules.columns)
    missing = lanes.join(missing_codes(counts, rules, codes), "set")
    return missing.select(*S.LANE, name(F.col("further")).alias("missing_charge"), "confidence")


def similar_contract_sheets(spark: SparkSession, folder: str, least: float = 0.5) -> DataFrame:
    """Contract sheets that quote mostly the same routes, such as renewals and copies.

    Two sheets are similar if at least ``least`` of the routes that either quotes
    stand in both. Sheets with the very same routes form a group, and only its
    smallest number is compared with others.
    """
    routes = kept(spark, folder).dropna(subset=["origin", "destination"]).select("workbook_id", "origin", "destination")
    return similar_sets(routes, "workbook_id", ["origin", "destination"], least).withColumnRenamed("similar", "similar_workbook_id")


def price_level_shifts(spark: SparkSession, folder: str, penalty: float = 0.05) -> DataFrame:
    """Months in which the market level of a port pair's base freight changes for good.

    The monthly medians are fitted by constant levels on a logarithmic scale. Each
    level costs ``penalty``; at the default, a change of 20 % counts if it holds
    for three months or more on either side.
    """
    months = _monthly_index(_coded_offers(spark, folder)).filter("median_40hc > 0").select(*GROUP, "month", "median_40hc")
    shifts = level_shifts(months, GROUP, "month", "median_40hc", penalty)
    change = (F.col("new_level") / F.col("old_level") - 1) * 100
    return shifts.withColumn("change_pct", change).withColumnsRenamed({"old_level": "old_40hc", "new_level": "new_40hc", "points": "months"})
