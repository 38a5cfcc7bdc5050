"""Jobs whose results grow with their input, and rules at the edges of their range."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from ratedesk import schema as S
from ratedesk.functions.dates import date_notation, sheet_date
from ratedesk.operators import cleaning as C
from ratedesk.operators.cleaning import counted_rates
from ratedesk.operators.components import component_roots
from ratedesk.operators.contracts import current_contracts
from ratedesk.operators.validation import bad_price
from ratedesk.plans import cleaning, market, reports
from ratedesk.sources.xlsx import _number_text


def test_components_of_chains_and_stars(spark):
    chain = [(f"c{i:04}", f"c{i + 1:04}") for i in range(300)]
    edges = [*chain, *((f"s{i}", "s0") for i in range(50)), ("z", "z"), ("y", None)]
    random.Random(1).shuffle(edges)
    roots = {r["v"]: r["root"] for r in component_roots(spark.createDataFrame(edges, "a string, b string")).collect()}
    assert roots == {f"c{i:04}": "c0000" for i in range(1, 301)} | {f"s{i}": "s0" for i in range(1, 50)}
    assert component_roots(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_long_report_explains_the_wide_one(spark, tiny):
    long = reports.rate_report_long(spark, tiny).collect()
    lanes = defaultdict(lambda: (Counter(), {}))
    for r in long:
        charges, pairs = lanes[r["workbook_id"], r["valid_from"], r["valid_to"], r["origin_name"], r["destination_name"], r["commodity"]]
        pair = r["origin_code"], r["destination_code"]
        pairs[pair] = r["port_rows"]
        if r["charge"] is not None:
            charges[pair, r["charge"]] += r["rows"]
    expected = Counter()
    for lane, (charges, pairs) in lanes.items():
        factor, first = 1, next(iter(pairs))
        for (pair, _), rows in charges.items():
            factor *= rows if pair == first else 1
        expected[lane] = sum(pairs.values()) * factor
    wide = reports.rate_report(spark, tiny)
    names = ["workbook_id", "Rate - Valid from", "Rate - Valid to", "Origin Port (name)", "Destination Port (name)", "Commodity"]
    assert {tuple(r)[:6]: r["count"] for r in wide.groupBy(*names).count().collect()} == dict(expected)


def test_corrections_turn_the_old_import_into_the_new(spark, tiny):
    changes = reports.import_corrections(spark, tiny).collect()
    after = Counter(tuple(r) for r in reports.rate_report_long(spark, tiny).collect())
    added, removed = (Counter(tuple(r)[1:] for r in changes if r["change"] == c) for c in ("added", "removed"))
    assert added and removed and not added - after and not removed & after


def test_market_index_equals_a_plain_loop(spark, tiny):
    columns = ["workbook_id", "row_idx", "effective_date", "expiry_date", "origin_code", "destination_code", "currency", "40HC"]
    offers = {tuple(r) for r in reports.base_rates(spark, tiny).select(*columns).collect() if None not in tuple(r)}
    prices, sheets = defaultdict(list), defaultdict(set)
    for sheet, _, start, end, *series, price in offers:
        month = start.replace(day=1)
        while start <= end and month <= end:
            prices[*series, month].append(price)
            sheets[*series, month].add(sheet)
            month = (month + dt.timedelta(days=32)).replace(day=1)
    before = lambda k: (*k[:3], (k[3] - dt.timedelta(days=1)).replace(day=1))
    expected = {k: (len(v), len(sheets[k]), median(v), median(prices[before(k)]) if before(k) in prices else None) for k, v in list(prices.items())}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in market.market_rate_index(spark, tiny).collect()}
    assert got == expected
    rows = market.contract_benchmark(spark, tiny).collect()
    assert sum(r["offers"] for r in rows) == len({o for o in offers if o[2] <= o[3]})
    assert all(r["above"] <= r["compared"] <= r["offers"] and (r["avg_ratio"] is None) == (r["compared"] == 0) for r in rows)


def test_latest_contract_wins_across_the_change_to_summer_time(spark):
    rows = [(1, "old", dt.datetime(2026, 3, 29, 2, 30)), (1, "new", dt.datetime(2026, 3, 29, 3, 10))]
    headers = spark.createDataFrame(rows, "workbook_id bigint, contract_number string, received_at timestamp_ntz")
    headers = headers.withColumns({"customer": F.lit("c"), "carrier": F.lit("d")})
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Oslo")
    try:
        assert current_contracts(headers).first()["contract_number"] == "new"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_date_cells_are_read_whole(spark):
    day = dt.date(2023, 3, 15)
    cells = {"45000": day, "0000045000": day, "45000\n": None, "2023-03-15": day, "2023-03-15\n": None, "15/03/2023": day, "15/03/2023\n": None, "99999999999999999999": None, "2958466": None, "2958465": dt.date(9999, 12, 31), "0": dt.date(1899, 12, 30)}
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = {r[0]: (r[1], r[2]) for r in df.select("c", sheet_date(F.col("c")), date_notation(F.col("c"))).collect()}
    assert {c: d for c, (d, _) in got.items()} == cells
    assert got["45000\n"][1] == "other" and got["0000045000"][1] == "serial"


def test_only_unreadable_prices_are_bad(spark):
    cells = {"00": False, "0": False, "0.00 USD": False, "12 USD": False, "USD": False, " ": False, None: False, "see note": True, "USD 100": True}
    df = spark.createDataFrame([(c,) for c in cells], "raw string")
    assert {r[0]: r[1] for r in df.select("raw", bad_price("raw")).collect()} == cells


@pytest.mark.parametrize("stored, shown", [("12.0", "12"), ("1e3", "1000"), ("12345678901234567890", "12345678901234567890"), ("0.5", "0.5"), ("n/a", "n/a")])
def test_numbers_of_any_size_are_shown_alike(stored, shown):
    assert _number_text(stored) == shown


def test_only_repeated_rows_are_shuffled_whole(spark):
    row = {"receipt": "A", "charge": "BAS", "received_at": dt.datetime(2026, 1, 1)}
    later = row | {"received_at": dt.datetime(2026, 1, 2)}
    rows = [row | {"workbook_id": i % 3, "row_idx": i} for i in range(9)]
    rows += [later | {"workbook_id": 0, "row_idx": 0}, *[r | {"workbook_id": None, "row_idx": 1} for r in (row, later, later)]]
    counted = counted_rates(spark.createDataFrame(rows, S.RATE_LINES_DDL))
    got = {(r["workbook_id"], r["row_idx"]): r["copies"] for r in counted.collect()}
    assert got == {(i % 3, i): 1 for i in range(9)} | {(0, 0): 2, (None, 1): 3} and counted.count() == len(got)
    plan = counted._jdf.queryExecution().executedPlan().toString()
    single = plan[plan.index("Union") : plan.index("HashAggregate")]
    assert "LeftAnti" in single and "hashpartitioning" not in single


def test_the_audit_prepares_only_corrected_rows(spark, scratch, monkeypatch):
    day = dt.datetime(2026, 1, 1)
    row = {"workbook_id": 1, "charge": "BAS", "received_at": day}
    rates = spark.createDataFrame([row | {"row_idx": i} for i in (0, 1, 2, 2, 3)], S.RATE_LINES_DDL)
    rates.write.parquet(f"{scratch}/rate_lines.parquet")
    fixes = [(1, 1, 2, "charge", "LSS", day), (2, 1, 9, "charge", "LSS", day)]
    spark.createDataFrame(fixes, S.CELL_PATCHES_DDL).write.parquet(f"{scratch}/cell_patches.parquet")
    prepared, distinct = [], C.distinct_rates
    monkeypatch.setattr(C, "distinct_rates", lambda rows: prepared.append(rows.count()) or distinct(rows))
    got = {r["patch_id"]: (r["status"], r["old_value"]) for r in cleaning.patch_audit(spark, scratch).collect()}
    assert got == {1: ("applied", "BAS"), 2: ("missing_row", None)} and prepared == [2]


def test_rates_are_not_shuffled_for_a_few_corrected_rows(spark):
    rates = spark.createDataFrame([{"workbook_id": 1, "row_idx": i, "charge": "BAS"} for i in range(3)], S.RATE_LINES_DDL)
    fixes = spark.range(20000).selectExpr("id patch_id", "1L workbook_id", "1L row_idx", "'charge' column_name", "string(id) new_value", "timestamp_ntz'2026-01-01' issued_at")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        patched = C.patch_cells(rates, fixes)
        assert "SortMergeJoin" not in patched._jdf.queryExecution().executedPlan().toString()
        assert {r["row_idx"]: r["charge"] for r in patched.collect()} == {0: "BAS", 1: "19999", 2: "BAS"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_keys_are_counted_one_by_one_only_near_repeats(spark, monkeypatch):
    keys = [(s, i) for s in (1, 2) for i in range(-20, 300)] + [(1, 7), (1, 7), (2, -3), (None, 4), (None, 4), (3, None), (3, None), (4, None)]
    stored, staged = {}, C.staged
    monkeypatch.setattr(C, "staged", lambda df, job: stored.setdefault(job, staged(df, job)))
    found = C.repeated_keys(spark.createDataFrame(keys, "workbook_id bigint, row_idx bigint"))
    assert sorted(map(str, map(tuple, found.collect()))) == ["(1, 7)", "(2, -3)", "(3, None)", "(None, 4)"]
    assert stored["runs-with-repeats"].count() == 5  # a row without a number takes no place, so its run is always looked at
