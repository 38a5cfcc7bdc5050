"""The rate store keeps one copy of each row, and price alerts do not depend on how a stream is cut."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ratedesk import schema as S
from ratedesk.operators.coded_rates import CODED_RATES_DDL
from ratedesk.plans import history
from ratedesk.plans.common import kept
from ratedesk.sinks import merge
from ratedesk.sinks.rate_store import RateStore
from ratedesk.sources import tables as T
from ratedesk.streaming.undercuts import OFFERS_DDL, base_offers, lowest_offers, undercut_alerts_stream
from tests.compare import diff, spark_rows


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_loading_twice_changes_nothing(spark, scratch, tables, request):
    folder = request.getfixturevalue(tables)
    first = history.rate_store_load(spark, folder, scratch)
    before, files = spark_rows(first), sorted(first.inputFiles())
    again = history.rate_store_load(spark, folder, scratch)
    assert sorted(again.inputFiles()) == files and diff(spark_rows(again), before) is None
    assert first.filter("source = 'rows'").count() == kept(spark, folder).count() > 0
    assert first.filter("source = 'workbook'").count() > 0


def test_a_load_replaces_just_the_sheets_that_changed(spark, scratch):
    # Made-up rows: sheet, row and price.
    def load(rows, sheets):
        df = spark.createDataFrame(rows, "workbook_id bigint, row_idx bigint, `40HC` double")
        known = {"source": F.lit("rows")} | {c: F.col(c) for c in df.columns}
        full = spark.createDataFrame([], CODED_RATES_DDL).unionByName(df.withColumns(known), allowMissingColumns=True)
        named = spark.createDataFrame([("rows", s) for s in sheets], "source string, workbook_id bigint")
        return store.load(*store.next_load(), full, named)

    store = RateStore(spark, scratch, CODED_RATES_DDL)
    rows = lambda: sorted(tuple(r) for r in store.table().select("workbook_id", "row_idx", "40HC").collect())
    assert load([(1, 0, 5.0), (1, 1, 6.0), (2, 0, None)], [1, 2])
    assert not load([(2, 0, None)], [2])
    assert load([(1, 0, 7.0)], [1, 3]) and rows() == [(1, 0, 7.0), (2, 0, None)]
    assert load([], [2]) and rows() == [(1, 0, 7.0)]


def expected_alerts(offers):
    """Each offer against all offers of an earlier instant, pair by pair."""
    pairs, out = defaultdict(set), set()
    for row, at, price, pair in offers:
        pairs[pair].add((row, at, price))
    for pair, rows in pairs.items():
        for row, at, price in rows:
            earlier = [p for _, t, p in rows if t < at]
            if earlier and price < min(earlier):
                out.add((*row, *pair, at, price, min(earlier)))
    return out


@pytest.mark.parametrize("slices", [1, 5])
def test_alerts_equal_a_plain_comparison_wherever_the_stream_is_cut(spark, tiny, scratch, slices):
    rates, ports = T.rate_lines(spark, tiny), T.port_lookup(spark, tiny)
    # Days instead of instants, and few ports, so that many offers meet and cuts fall between equal times.
    names = [r[0] for r in ports.dropna().select("port_name").orderBy("port_name").limit(3).collect()]
    dated = rates.filter("charge = 'BAS'").withColumn("received_at", F.date_trunc("month", "received_at").cast("timestamp_ntz"))
    pick = F.element_at(F.array(*map(F.lit, names)), F.pmod("row_idx", F.lit(3)).cast("int") + 1)
    busy = dated.withColumn("load_port", pick).withColumn("discharge_port", F.lit(names[0]))
    rows = busy.select(*[f.split()[0] for f in S.RATE_LINES_DDL.split(", ")]).collect()
    rows += rows[:40]
    random.Random(3).shuffle(rows)
    rows.sort(key=lambda r: r["received_at"])
    found = None
    for i in range(slices):
        part = rows[i * len(rows) // slices : (i + 1) * len(rows) // slices]
        spark.createDataFrame(part, S.RATE_LINES_DDL).coalesce(1).write.parquet(f"{scratch}/in/slice={i}")
        found = undercut_alerts_stream(spark, f"{scratch}/in/*", ports, f"{scratch}/store")
    offers = base_offers(spark.createDataFrame(rows, S.RATE_LINES_DDL), ports).collect()
    plain = [((r["workbook_id"], r["row_idx"]), r["received_at"], r["40HC"], (r["origin_code"], r["destination_code"], r["currency"])) for r in offers]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) > 0 and set(got) == expected_alerts(plain)


def test_two_offers_stand_for_all_earlier_ones_of_a_port_pair(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    rows = [(1, i, "A", "B", "USD", day(n), price) for i, (n, price) in enumerate([(1, 9.0), (2, 5.0), (3, 7.0), (4, 8.0), (4, 6.0)])]
    found = lowest_offers(spark.createDataFrame([*rows, (1, 9, "A", "C", "USD", day(2), 4.0)], OFFERS_DDL)).collect()
    assert {(r["destination_code"], r["received_at"], r["40HC"]) for r in found} == {("B", day(3), 5.0), ("B", day(4), 6.0), ("C", day(2), 4.0)}
    assert len(found) == 3


def test_a_merge_compares_stored_rows_by_key_only(spark, scratch, monkeypatch):
    stored, staged = [], merge.staged
    monkeypatch.setattr(merge, "staged", lambda df, job: stored.append(staged(df, job)) or stored[-1])
    rows = lambda *numbers: spark.createDataFrame([{"workbook_id": 1, "row_idx": i, "charge": "BAS"} for i in numbers], S.RATE_LINES_DDL)
    none = spark.createDataFrame([], S.CELL_PATCHES_DDL)
    rates = merge.MergedRates(spark, scratch, 2)
    rates.merge("a", rows(0, 1, 2), none)
    rates.merge("b", rows(2, 2, 3), none)
    assert [sorted(map(tuple, s.collect())) for s in stored] == [[], [(1, 2)]]
    assert sorted(r["row_idx"] for r in rates.table().collect()) == [0, 1, 2, 3]
