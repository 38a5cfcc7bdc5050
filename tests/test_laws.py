"""Laws every job must keep, checked on the deliberately dirty tables (nulls,
repeated rows and keys), plus brute-force checks of the jobs whose answer has
no short SQL statement."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ratedesk import schema as S
from ratedesk.operators.contracts import current_contracts
from ratedesk.plans import cleaning, history, lanes, market, ports, reports
from ratedesk.plans.common import kept
from ratedesk.sources import tables as T


def test_lane_numbers_have_no_gaps(spark, odd):
    idx = lanes.lane_index(spark, odd)
    per_book = idx.groupBy("workbook_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("lane_no").alias("lo"), F.max("lane_no").alias("hi"),
        F.count_distinct("lane_no").alias("d"),
    )
    bad = per_book.filter((F.col("lo") != 0) | (F.col("hi") != F.col("n") - 1) | (F.col("d") != F.col("n")))
    assert bad.count() == 0


def test_reject_summary_agrees_with_filter(spark, odd):
    kept_rows = kept(spark, odd).count()
    total = cleaning.filter_reject_summary(spark, odd).agg(F.sum("kept")).first()[0]
    assert kept_rows == total


def test_charge_flags_exclusive(spark, odd):
    assert cleaning.charge_flags(spark, odd).filter(F.col("has_ohc") + F.col("has_dhc") > 1).count() == 0


def test_fanout_is_product_of_factors(spark, odd):
    df = reports.lane_fanout(spark, odd)
    assert df.count() > 0
    assert df.filter(F.col("rows_out") != F.col("charge_factor") * F.col("port_factor")).count() == 0


def test_spec_report_has_no_duplicates(spark, odd):
    report = reports.rate_report_spec(spark, odd)
    assert report.count() == report.distinct().count()


def test_report_duplicates_are_non_negative(spark, odd):
    assert reports.report_duplicates(spark, odd).filter(F.col("removed") < 0).count() == 0


def test_workbook_summary_counts_are_filled(spark, odd):
    df = reports.workbook_summary(spark, odd)
    counts = ["rows", "kept_rows", "lanes", "coded_rows", "spec_rows", "unknown_names", "invalid_rows"]
    assert df.filter(F.greatest(*[F.col(c).isNull().cast("int") for c in counts]) > 0).count() == 0
    assert df.count() == T.rate_lines(spark, odd).select("workbook_id").distinct().count()


def test_history_has_one_current_version(spark, odd):
    hist = history.contract_history(spark, odd)
    per = hist.groupBy("workbook_id").agg(F.sum(F.col("is_current").cast("int")).alias("c"))
    assert per.filter(F.col("c") != 1).count() == 0
    rows = sorted(
        (r["workbook_id"], r["valid_from"], r["valid_to"]) for r in hist.collect()
    )
    by_book = defaultdict(list)
    for w, a, b in rows:
        by_book[w].append((a, b))
    for spans in by_book.values():
        for (a1, b1), (a2, _) in zip(spans, spans[1:]):
            assert b1 is not None and b1 <= a2


def test_merged_store_equals_corrections(spark, tiny, scratch):
    from tests.compare import diff, spark_rows

    direct = spark_rows(cleaning.patch_cells(spark, tiny))
    merged = history.patched_rates_merge(spark, tiny, store=f"{scratch}/store", period="quarter")
    assert diff(spark_rows(merged), direct) is None
    again = history.patched_rates_merge(spark, tiny, store=f"{scratch}/store", period="quarter")
    assert diff(spark_rows(again), direct) is None


def test_approximate_lane_counts(spark, sf001):
    approx = {r["carrier"]: r for r in market.approx_lane_counts(spark, sf001).collect()}
    k = kept(spark, sf001).join(current_contracts(T.contract_headers(spark, sf001)).select("workbook_id", "carrier"), "workbook_id", "left")
    exact = {
        r["carrier"]: r
        for r in k.groupBy("carrier").agg(
            F.count_distinct(F.to_json(F.struct(*S.LANE))).alias("lanes"),
            F.count_distinct(F.to_json(F.struct("origin", "destination"))).alias("routes"),
        ).collect()
    }
    assert set(approx) == set(exact)
    ok = 0
    for c, e in exact.items():
        a = approx[c]
        good = all(
            (a[f"approx_{m}"] == e[m]) if e[m] < 100 else abs(a[f"approx_{m}"] - e[m]) <= 0.05 * e[m]
            for m in ("lanes", "routes")
        )
        ok += good
    assert ok >= math.ceil(0.95 * len(exact))


def test_quantiles_are_ranked_values(spark, sf001):
    got = market.charge_price_quantiles(spark, sf001).collect()
    from ratedesk.operators.prices import expand_prices

    rows = expand_prices(
        kept(spark, sf001).filter(F.col("charge").isin(S.GLOSSARY)), "spec", keep=["charge"]
    ).filter(F.col("currency").isNotNull() & F.col("40HC").isNotNull())
    values = defaultdict(list)
    for r in rows.collect():
        values[(r["charge"], r["currency"])].append(r["40HC"])
    for r in got:
        vs = sorted(values[(r["charge"], r["currency"])])
        assert len(vs) == r["rows"]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * len(vs))
            slack = math.ceil(0.01 * len(vs))
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_validity_gaps_by_day_enumeration(spark, sf001):
    got = sorted(
        (r["carrier"], r["origin"], r["destination"], r["gap_from"], r["gap_to"], r["days"])
        for r in market.validity_gaps(spark, sf001).collect()
    )
    k = kept(spark, sf001).join(current_contracts(T.contract_headers(spark, sf001)).select("workbook_id", "carrier"), "workbook_id", "left")
    rows = k.filter(
        (F.col("charge") == "BAS") & F.col("effective_date").isNotNull() & F.col("expiry_date").isNotNull()
        & (F.col("effective_date") <= F.col("expiry_date")) & F.col("origin").isNotNull()
        & F.col("destination").isNotNull() & F.col("carrier").isNotNull()
    ).select("carrier", "origin", "destination", "effective_date", "expiry_date").collect()
    covered = defaultdict(set)
    for r in rows:
        d = r["effective_date"]
        while d <= r["expiry_date"]:
            covered[(r["carrier"], r["origin"], r["destination"])].add(d)
            d += dt.timedelta(days=1)
    expected = []
    for key, days in covered.items():
        lo, hi = min(days), max(days)
        d, start = lo, None
        while d <= hi:
            if d not in days and start is None:
                start = d
            if d in days and start is not None:
                expected.append((*key, start, d - dt.timedelta(days=1), (d - start).days))
                start = None
            d += dt.timedelta(days=1)
    assert got == sorted(expected)


def test_overlapping_validity_by_brute_force(spark, tiny):
    got = sorted(tuple(r) for r in lanes.overlapping_validity(spark, tiny).select(
        "workbook_id", "row_a", "row_b", "overlap_from", "overlap_to").collect())
    rows = kept(spark, tiny).filter(
        F.col("effective_date").isNotNull() & F.col("expiry_date").isNotNull()
        & (F.col("effective_date") <= F.col("expiry_date")) & F.col("origin").isNotNull()
        & F.col("destination").isNotNull() & F.col("commodity").isNotNull() & F.col("charge").isNotNull()
    ).collect()
    expected = []
    for a in rows:
        for b in rows:
            same = all(a[c] == b[c] for c in ("workbook_id", "origin", "destination", "commodity", "charge"))
            if not same or a["row_idx"] >= b["row_idx"]:
                continue
            lo, hi = max(a["effective_date"], b["effective_date"]), min(a["expiry_date"], b["expiry_date"])
            differ = (a["effective_date"], a["expiry_date"]) != (b["effective_date"], b["expiry_date"])
            if lo <= hi and differ:
                expected.append((a["workbook_id"], a["row_idx"], b["row_idx"], lo, hi))
    assert got == sorted(expected)


def test_port_clusters_by_union_find(spark, odd):
    import unicodedata

    got = {r["port_name"]: (r["cluster"], r["cluster_size"], tuple(r["codes"])) for r in ports.port_name_clusters(spark, odd).collect()}
    rows = T.port_lookup(spark, odd).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for r in rows:
        n = r["port_name"]
        find(("n", n))
        union(("n", n), ("f", unicodedata.normalize("NFC", n).strip().casefold()))
        if r["port_code"] is not None:
            union(("n", n), ("c", r["port_code"]))
    members = defaultdict(set)
    codes = defaultdict(set)
    for r in rows:
        root = find(("n", r["port_name"]))
        members[root].add(r["port_name"])
        if r["port_code"] is not None:
            codes[root].add(r["port_code"])
    expected = {}
    for root, names in members.items():
        smallest = min(names, key=lambda s: s.encode("utf-8"))
        for n in names:
            expected[n] = (smallest, len(names), tuple(sorted(codes[root])))
    assert got == expected


def test_rate_changes_consecutive_starts(spark, sf001):
    got = market.rate_changes(spark, sf001)
    assert got.filter(F.col("prev_from") >= F.col("valid_from")).count() == 0
    bad = got.filter(F.abs(F.col("change_pct") - (F.col("new_40hc") / F.col("prev_40hc") - 1) * 100) > 1e-6)
    assert bad.count() == 0


@pytest.mark.parametrize("job", [
    cleaning.patch_audit, cleaning.duplicate_rate_rows, cleaning.late_deliveries, lanes.all_in_price,
    lanes.thc_disagreements, lanes.inclusive_conflicts, market.cheapest_base_rate, market.expiring_contracts,
    ports.suggest_port_codes, ports.port_name_variants, reports.report_unpivot,
])
def test_jobs_run_on_dirty_tables(spark, odd, job):
    job(spark, odd).count()
