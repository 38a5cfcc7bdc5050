"""Cheapest paths, close names, calendars and sheet changes against plain loops over small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest

from ratedesk import schema as S
from ratedesk.operators import routes
from ratedesk.operators.calendar import in_force
from ratedesk.operators.revisions import entry_changes, previous_sheets
from ratedesk.operators.routes import cheapest_paths
from ratedesk.operators.spelling import similar_names
from ratedesk.plans import market, ports
from ratedesk.sources import tables as T

DAY = dt.date(2026, 1, 1)


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def best_totals(legs):
    """Lowest price of all simple paths of one to three legs that share a day."""
    best, leaving = {}, defaultdict(list)
    for leg in legs:
        leaving[leg[0], leg[2]].append(leg)

    def walk(start, at, currency, price, first, last, seen):
        for _, to, _, more, a, b in leaving[at, currency]:
            a, b = max(first, a), min(last, b)
            if to not in seen and a <= b:
                key = start, to, currency
                best[key] = min(best.get(key, float("inf")), price + more)
                if len(seen) < 3:
                    walk(start, to, currency, price + more, a, b, seen | {to})

    for start, currency in list(leaving):
        walk(start, start, currency, 0.0, dt.date.min, dt.date.max, {start})
    return best


def test_cheapest_paths_equal_a_full_search(spark):
    pick = random.Random(4)
    legs = []
    for _ in range(220):
        start = DAY + dt.timedelta(pick.randint(0, 300))
        legs.append((pick.choice("ABCDEFGHIJ"), pick.choice("ABCDEFGHIJ"), pick.choice(["USD", "USD", "EUR"]), float(pick.randint(1, 900)), start, start + dt.timedelta(pick.choice([0, 5, 40, 200]))))
    df = spark.createDataFrame(legs, "origin_code string, destination_code string, currency string, price double, valid_from date, valid_to date")
    rows = cheapest_paths(df).collect()
    assert {tuple(r)[:3]: r["total"] for r in rows} == pytest.approx(best_totals(legs))
    assert any(len(r["via"]) == 2 for r in rows)
    for r in rows:  # the path named has that price and validity
        stops = [r["origin_code"], *r["via"], r["destination_code"]]
        steps = [[x for x in legs if x[:3] == (a, b, r["currency"])] for a, b in itertools.pairwise(stops)]
        found = [p for p in itertools.product(*steps) if max(x[4] for x in p) == r["valid_from"] and min(x[5] for x in p) == r["valid_to"]]
        assert r["valid_from"] <= r["valid_to"] and min(sum(x[3] for x in p) for p in found) == r["total"]
        direct = [x[3] for x in legs if x[:3] == (r["origin_code"], r["destination_code"], r["currency"])]
        assert r["direct"] == (min(direct) if direct else None)
    assert cheapest_paths(df.filter("false")).count() == 0


def test_cheapest_paths_are_found_without_listing_all_paths(spark, monkeypatch):
    monkeypatch.setattr(routes, "CELLS", 1)  # one origin at a time
    ports = [f"P{i}" for i in range(14)]
    legs = [(a, b, "USD", 1.0 + i * 37 % 101, DAY + dt.timedelta(i % 9), DAY + dt.timedelta(i % 9 + 4)) for i, (a, b) in enumerate(itertools.permutations(ports, 2))]
    df = spark.createDataFrame(legs, "origin_code string, destination_code string, currency string, price double, valid_from date, valid_to date")
    for most_legs in (1, 3):
        found = cheapest_paths(df, most_legs)
        assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
        totals = {tuple(r)[:3]: r["total"] for r in found.collect()}
        assert totals == (best_totals(legs) if most_legs == 3 else {x[:3]: x[3] for x in legs})


def test_routes_of_the_rate_sheets(spark, tiny):
    offers = market._coded_base(spark, tiny).filter("`40HC` > 0 and effective_date <= expiry_date")
    legs = {tuple(r) for r in offers.select(*market.GROUP, "40HC", "effective_date", "expiry_date").collect()}
    got = {tuple(r)[:3]: r["total_40hc"] for r in market.transshipment_routes(spark, tiny).collect()}
    assert got == pytest.approx(best_totals(legs)) and len(got) > 20


def test_close_names_equal_all_pairs(spark):
    pick = random.Random(2)
    known = {"".join(pick.choices("abcdé ,", k=pick.randint(0, 12))) for _ in range(150)} | {"aaaaaaaaaa", "", "a", "\U0001f6a2 port"}
    names = {w[:i] + pick.choice(["", "x", "é"]) + w[i + pick.randint(0, 2) :] for w in known for i in (len(w) // 2, 1)} | {"aaaaaaaa", "bb"}
    frame = lambda values: spark.createDataFrame([(v,) for v in values], "folded string")
    for edits in (0, 1, 2, 3):
        expected = {(a, b, n) for a, b in itertools.product(names, known) if (n := distance(a, b)) <= edits}
        assert {tuple(r) for r in similar_names(frame(names), frame(known), edits).collect()} == expected


def test_misspelt_names_of_the_rate_sheets(spark, tiny):
    fold = lambda name: ports.P.unicodedata.normalize("NFC", name).strip().casefold()
    rows, codes = defaultdict(int), defaultdict(set)
    for r in ports.unknown_port_names(spark, tiny).collect():
        rows[r["name"]] += r["rows"]
    for r in T.port_lookup(spark, tiny).collect():
        codes[r["port_name"]].add(r["port_code"])
    expected = {(a, b, n, tuple(sorted(codes[b] - {None})), rows[a]) for a in rows for b in codes if abs(len(fold(a)) - len(fold(b))) <= 2 and (n := distance(fold(a), fold(b))) <= 2}
    got = [(r["name"], r["port_name"], r["edits"], tuple(r["codes"]), r["rows"]) for r in ports.misspelt_port_names(spark, tiny).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and expected


def test_variants_and_suggested_codes(spark, scratch):
    """Names and codes made up for the test."""
    names = [("Oslo, Nord", "NOOSL"), ("OSLO, NORD ", "NOOSL"), ("Bergen, Nord", "NOBGO"), ("Caf\u00e9, Sud", "SUCAF"), ("Cafe\u0301, Sud", "SUCAX"), ("Ville, Sud", None)]
    spark.createDataFrame(names, "port_name string, port_code string").write.parquet(f"{scratch}/port_lookup.parquet")
    used = ["oslo, nord", "CAF\u00c9, SUD", "Narvik, Nord", "Rome, Est", "Bergen, Nord"]
    rows = [{"workbook_id": i % 2, "row_idx": i, "load_port": name, "service_mode": "CY/CY", "commodity": "FAK", "rate_basis": "PER_CONTAINER"} for i, name in enumerate(used * 2)]
    spark.createDataFrame(rows, S.RATE_LINES_DDL).write.parquet(f"{scratch}/rate_lines.parquet")
    spark.createDataFrame([], S.CELL_PATCHES_DDL).write.parquet(f"{scratch}/cell_patches.parquet")
    variants = {tuple(r) for r in ports.port_name_variants(spark, scratch).collect()}
    assert variants == {(n, f, 2) for n, f in zip([x[0] for x in names if x[0][0] in "OC"], ["oslo, nord"] * 2 + ["caf\u00e9, sud"] * 2, strict=True)}
    got = {r["name"]: tuple(r)[1:] for r in ports.suggest_port_codes(spark, scratch).collect()}
    assert got == {
        "oslo, nord": (2, 2, ["NOOSL"], "NOOSL", "folded", "NO"),
        "CAF\u00c9, SUD": (2, 2, ["SUCAF", "SUCAX"], None, "ambiguous", "SU"),
        "Narvik, Nord": (2, 2, [], None, "country", "NO"),
        "Rome, Est": (2, 2, [], None, None, None),
    }


@pytest.mark.parametrize("few", [0, 3, 64])
def test_days_in_force_equal_a_plain_calendar(spark, few):
    pick = random.Random(8)
    offers = []
    for rank in range(300):
        start = dt.date(1969, 11, 1) + dt.timedelta(pick.randint(0, 120))
        offers.append((pick.choice("abc"), start, start + dt.timedelta(pick.choice([-1, 0, 1, 6, 90])), rank, pick.choice(["x", "y", None])))
    offers += [("long", dt.date(1, 1, 1), dt.date(9999, 12, 31), 1, "x"), ("long", DAY, DAY, 2, "y"), ("long", DAY, DAY + dt.timedelta(1), 0, "z")]
    df = spark.createDataFrame(offers, "g string, effective_date date, expiry_date date, rank int, price string")
    got = [tuple(r) for r in in_force(df, ["g"], ["rank"], ["price"], few).collect()]
    one = dt.timedelta(1)
    assert sorted(r for r in got if r[0] == "long") == [
        ("long", dt.date(1, 1, 1), DAY - one, "x"), ("long", DAY, DAY, "y"), ("long", DAY + one, dt.date(9999, 12, 31), "x"),
    ]
    chosen = {}
    for g, a, b, _, price in offers[:300]:  # later offers replace earlier ones
        chosen |= {(g, a + dt.timedelta(i)): price for i in range((b - a).days + 1)}
    runs = {k: v for k, v in chosen.items() if (k[0], k[1] - one) not in chosen or chosen[k[0], k[1] - one] != v}
    assert {(g, a): price for g, a, _, price in got if g != "long"} == runs
    assert sum((b - a).days + 1 for g, a, b, _ in got if g != "long") == len(chosen)


def test_changes_turn_the_old_sheet_into_the_new(spark):
    pick = random.Random(6)
    series = {i: (pick.choice("mn"), i * 7 % 5) for i in range(12)}
    sheets = {i: {(pick.choice(["P", "Q", "R"]), pick.choice(["BAS", "LSS"]), pick.choice([1.0, 2.0, None])) for _ in range(5)} for i in series}
    frame = spark.createDataFrame([(i, *entry) for i, entries in sheets.items() for entry in entries], "workbook_id int, origin string, charge string, price double")
    pairs = previous_sheets(spark.createDataFrame([(i, *s) for i, s in series.items()], "workbook_id int, customer string, first_received int"), ["customer"])
    got = {tuple(r) for r in entry_changes(frame, pairs, ["origin", "charge"], ["price"]).collect()}
    expected = set()
    for customer in "mn":
        ordered = sorted((received, i) for i, (c, received) in series.items() if c == customer)
        for (_, old), (_, new) in itertools.pairwise(ordered):
            for side, other, alone, repriced in ((new, old, "added", "new_price"), (old, new, "dropped", "old_price")):
                subjects = {e[:2] for e in sheets[other]}
                expected |= {(new, old, repriced if e[:2] in subjects else alone, *e) for e in sheets[side] - sheets[other]}
    assert got == expected and {r[2] for r in got} == {"added", "dropped", "new_price", "old_price"}


def test_entries_are_shuffled_once_to_compare_two_sheets(spark):
    entries = spark.createDataFrame([(1, "A", 5.0), (2, "A", 6.0), (2, "B", None)], "workbook_id bigint, port string, price double")
    pairs = spark.createDataFrame([(2, 1)], "workbook_id bigint, prev_workbook_id bigint").hint("broadcast")
    changes = entry_changes(entries, pairs, ["port"], ["price"])
    assert changes._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {tuple(r)[2:] for r in changes.collect()} == {("old_price", "A", 5.0), ("new_price", "A", 6.0), ("added", "B", None)}
