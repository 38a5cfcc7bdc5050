"""Similar sheets, price levels and table places against plain loops over made-up rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratedesk import schema as S
from ratedesk.operators.cleaning import filter_rates
from ratedesk.operators.levels import level_shifts, segment_starts
from ratedesk.operators.locate import locate_rate_tables
from ratedesk.operators.overlap import similar_sets
from ratedesk.plans import market
from ratedesk.sources import tables as T


@pytest.mark.parametrize("least", [0.5, 0.8, 1.0])
def test_similar_sets_equal_a_comparison_of_all_pairs(spark, least):
    pick, sets = random.Random(1), {}
    for g in range(120):
        base = sets[pick.randrange(g)] if g and pick.random() < 0.7 else set(pick.sample(range(60), pick.randint(1, 20)))
        sets[g] = (base | {pick.randrange(60)}) - {pick.randrange(60)} or {0} if pick.random() < 0.6 else set(base)
    rows = [(g, None if i == 7 else str(i), i % 3) for g, items in sets.items() for i in items] * 2
    got = {(r["g"], r["similar"]): (r["shared"], r["similarity"]) for r in similar_sets(spark.createDataFrame(rows, "g int, x string, y int"), "g", ["x", "y"], least).collect()}
    first = {g: min(h for h in sets if sets[h] == sets[g]) for g in sets}
    want = {(f, g): (len(sets[g]), 1.0) for g, f in first.items() if f != g}
    for a, b in itertools.combinations(sorted(set(first.values())), 2):
        shared, every = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if shared / every >= least:
            want[a, b] = shared, shared / every
    assert got == want and want


def test_segments_cost_least_of_all_cuts():
    random_values = np.random.default_rng(2)
    for n in (1, 2, 5, 9):
        for penalty in (0.01, 0.3):
            values = np.repeat(random_values.normal(size=3), 3)[:n] + 0.1 * random_values.normal(size=n)
            cost = lambda starts, v=values, p=penalty: sum(((run - run.mean()) ** 2).sum() + p for run in np.split(v, starts))
            cuts = [list(c) for k in range(n) for c in itertools.combinations(range(1, n), k)]
            assert cost(segment_starts(values, penalty)[1:]) == pytest.approx(min(map(cost, cuts)))


def test_level_shifts_name_the_month_and_both_levels(spark):
    rows = [("a", m, 100.0 if m < 6 else 150.0) for m in range(12)] + [("b", m, 80.0 + m % 2) for m in range(9)] + [(None, 3, 5.0)]
    got = level_shifts(spark.createDataFrame(rows, "s string, m int, v double"), ["s"], "m", "v", 0.05).collect()
    assert [tuple(r) for r in got] == [("a", 6, pytest.approx(100), pytest.approx(150), 6)]


def test_moved_tables_are_found(spark):
    header = ["note", *S.EXPECTED_HEADERS[:4], " effective date ", *S.EXPECTED_HEADERS[5:-1]]
    data = ["x", "A", None, "B", None, "2026-01-01", None, "CY/CY", "FAK", None, "BAS", "PER_CONTAINER", "100 USD"]
    rows = [["Carrier", "C"], None, header, data, data, [None], data, ["Rates exclude tax", None], ["Valid 2026"], ["Ask us"]]
    few = [["Receipt", "Delivery"], data]
    grid = [(1, "Any", i + 4, r or []) for i, r in enumerate(rows)] + [(2, "Any", i, r) for i, r in enumerate(few)] + [(3, "Any", 5, header)]
    got = locate_rate_tables(spark.createDataFrame(grid, "workbook_id bigint, sheet string, row_no bigint, cells array<string>")).orderBy("workbook_id").collect()
    assert [tuple(r) for r in got] == [(1, "Any", 6, 10, 2, 15, ["45HDRY"]), (3, "Any", 5, 5, 2, 15, ["45HDRY"])]


def test_sheets_renewed_under_a_new_number_are_similar(spark, tiny, scratch):
    rates = T.rate_lines(spark, tiny)
    renewed = rates.withColumn("workbook_id", -F.col("workbook_id"))
    rates.union(renewed).write.parquet(f"{scratch}/rate_lines.parquet")
    T.cell_patches(spark, tiny).limit(0).write.parquet(f"{scratch}/cell_patches.parquet")
    found = {(r["workbook_id"], r["similar_workbook_id"]) for r in market.similar_contract_sheets(spark, scratch).collect()}
    routes = filter_rates(rates).filter("coalesce(load_port, receipt) is not null and coalesce(discharge_port, delivery) is not null")
    sheets_with_routes = {r[0] for r in routes.select("workbook_id").distinct().collect()}
    linked = {abs(w) for pair in found for w in pair}
    assert linked == sheets_with_routes and sheets_with_routes


def test_price_levels_change_where_they_should(spark, sf001):
    shifts = market.price_level_shifts(spark, sf001).collect()
    index = {(r["origin_code"], r["destination_code"], r["currency"], r["month"]) for r in market.market_rate_index(spark, sf001).collect()}
    assert shifts and all(tuple(r)[:4] in index and r["old_40hc"] != r["new_40hc"] and r["months"] > 0 for r in shifts)
