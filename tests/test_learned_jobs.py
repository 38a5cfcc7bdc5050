"""Expected prices against a dense least-squares solution, and charge bundles against a full search."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from ratedesk import schema as S
from ratedesk.operators.bundles import bundle_rules, missing_codes
from ratedesk.operators.effects import with_expected
from ratedesk.plans import market
from ratedesk.plans.common import kept


def dense(rows):
    """Fitted values of ``(categories, value)`` rows."""
    levels = {x: i for i, x in enumerate(dict.fromkeys((k, c) for r, _ in rows for k, c in enumerate(r)))}
    table = np.zeros((len(rows), len(levels)))
    for at, (r, _) in enumerate(rows):
        table[at, [levels[k, c] for k, c in enumerate(r)]] = 1
    return table @ np.linalg.lstsq(table, np.array([v for _, v in rows]), rcond=None)[0]


def test_effects_equal_a_dense_solution(spark):
    pick = random.Random(3)
    rows = [(g, pick.choice("abcdefg"), pick.choice("uvwxyz"), str(pick.randint(1, 4)), pick.gauss(7, 2)) for g in ("USD", "EUR") for _ in range(150)]
    rows += [("USD", "only", "here", "9", 3.5), ("GBP", "a", "u", "1", 2.0)]  # levels without links to the others
    df = spark.createDataFrame(rows, "currency string, x string, y string, z string, v double")
    got = {tuple(r)[:5]: r["expected"] for r in with_expected(df, "currency", ["x", "y", "z"], "v").collect()}
    for currency in ("USD", "EUR", "GBP"):
        own = [r for r in rows if r[0] == currency]
        assert [got[r] for r in own] == pytest.approx(dense([(r[1:4], r[4]) for r in own]), abs=1e-6)


def test_expected_rates_of_the_rate_sheets(spark, tiny):
    rows = market.expected_base_rate(spark, tiny).collect()
    starts = {(r["workbook_id"], r["row_idx"]): r["effective_date"] for r in kept(spark, tiny).select("workbook_id", "row_idx", "effective_date").collect()}
    currencies = defaultdict(list)
    for r in rows:
        currencies[r["currency"]].append(r)
    for own in currencies.values():
        fitted = dense([((r["origin_code"], r["destination_code"], r["carrier"], str(starts[r["workbook_id"], r["row_idx"]])[:7]), np.log(r["40HC"])) for r in own])
        assert [r["expected_40hc"] for r in own] == pytest.approx(np.exp(fitted), rel=1e-3)
        assert all(r["outlier"] == (r["ratio"] > 2 or r["ratio"] < 0.5) for r in own)
    assert len(rows) > 20


def searched(lanes, codes, share, confidence):
    """All rules, and the best one for every set of codes that lacks a further code."""
    rules, best = {}, {}
    for size in range(1, len(codes)):
        for held in map(frozenset, itertools.combinations(codes, size)):
            having = [x for x in lanes if held <= x]
            if having and len(having) / len(lanes) >= share:
                for c in set(codes) - held:
                    if (part := sum(c in x for x in having) / len(having)) >= confidence:
                        rules[held, c] = part
    for x in set(lanes):
        for (held, c), part in rules.items():
            if held <= x and c not in x:
                best[x, c] = max(best.get((x, c), 0), part)
    return rules, best


def test_bundles_equal_a_full_search(spark):
    pick, codes = random.Random(5), list("ABCDEFG")
    lanes = [frozenset(c for c in codes if pick.random() < (0.95 if c in "ABC" else 0.4)) for _ in range(300)]
    number = lambda held: sum(1 << codes.index(c) for c in held)
    counts = spark.createDataFrame([(number(x), lanes.count(x)) for x in set(lanes)], "set int, lanes bigint")
    rules, best = searched(lanes, codes, 0.05, 0.9)
    got = bundle_rules(counts, codes, 0.05, 0.9)
    assert {(r["set"], codes[r["further"]]): r["confidence"] for r in got.collect()} == {(number(h), c): p for (h, c), p in rules.items()}
    missing = {(r["set"], codes[r["further"]]): r["confidence"] for r in missing_codes(counts, got, codes).collect()}
    assert missing == {(number(x), c): p for (x, c), p in best.items()} and missing


def test_incomplete_lanes_of_the_rate_sheets(spark, tiny, scratch):
    got = market.charge_bundles(spark, tiny, f"{scratch}/out").collect()
    rules = spark.read.parquet(f"{scratch}/out/rules").collect()
    lanes = defaultdict(set)
    for r in kept(spark, tiny).collect():
        listed = "".join(c if c.isascii() and c.isalnum() else " " for c in r["inclusive_surcharges"] or "").split()
        lanes[tuple(r[c] for c in S.LANE)] |= {r["charge"], *listed} & set(S.GLOSSARY)
    expected = {}
    for rule in rules:
        held = set(rule["charges"])
        having = [x for x in lanes.values() if held <= x]
        assert len(having) == rule["lanes"] and sum(rule["further_charge"] in x for x in having) == rule["with_further"]
        for lane, x in lanes.items():
            if held <= x and rule["further_charge"] not in x:
                key = (*lane, rule["further_charge"])
                expected[key] = max(expected.get(key, 0), rule["confidence"])
    assert {tuple(r)[:-1]: r["confidence"] for r in got} == expected
