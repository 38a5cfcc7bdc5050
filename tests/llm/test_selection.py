"""Source mixing, vector search, sharding and the pipeline."""

from __future__ import annotations

from collections import Counter, defaultdict
from zlib import crc32

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F

from ratedesk.llm import neighbours
from ratedesk.llm.mixing import mix_sources, mixed_documents
from ratedesk.llm.neighbours import balanced_parts, nearest_neighbours
from ratedesk.llm.ordering import running_totals
from ratedesk.llm.sharding import assign_shards, hilbert_index, with_shards, write_shards
from tests.llm.rows import SCHEMA, prose


def test_running_totals_equal_a_plain_loop(spark):
    rows = [(i, None if i % 7 == 0 else i % 3, (i * 37) % 101) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, g int, v int")
    got = {r["id"]: (r["before_rows"], r["before_total"]) for r in running_totals(df, [F.col("v"), F.col("id")], "v", ["g"]).collect()}
    seen, expected = defaultdict(lambda: (0, 0)), {}
    for i, g, v in sorted(rows, key=lambda r: (r[2], r[0])):
        expected[i] = seen[g]
        seen[g] = seen[g][0] + 1, seen[g][1] + v
    assert got == expected


def mixed_rows():
    sizes = [("a", 900), ("b", 300), ("c", 60), ("é", 30), (None, 500)]
    return [(i, prose(i, 1 + i % 40), "en", source, None) for i, source in enumerate(s for s, n in sizes for _ in range(n))]


def test_every_source_meets_its_target(spark):
    docs = spark.createDataFrame([*mixed_rows(), (9000, None, "en", "a", None), (9001, " \t\n", None, "a", None)], SCHEMA)
    rows = mix_sources(docs).collect()
    size, taken = Counter(), Counter()
    for r in rows:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert r["taken"] <= 2 * r["size"]
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    budget, full = 1.5 * sum(size.values()), set()
    while True:
        left = budget - sum(2 * size[s] for s in full)
        share = {s: 2 * size[s] if s in full else left * weight[s] / sum(weight[x] for x in size if x not in full) for s in size}
        if not (above := {s for s in size if share[s] > 2 * size[s]}):
            break
        full |= above
    for r in rows:
        assert r["source_size"] == size[r["source"]] and r["target"] == pytest.approx(share[r["source"]])
    assert all(abs(taken[s] - share[s]) <= 40 for s in size)
    assert sorted(map(str, mix_sources(docs.repartition(5)).collect())) == sorted(map(str, rows))
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["repeats"] for r in rows)


def test_better_documents_are_likelier(spark):
    docs = spark.createDataFrame([(i, "one two three", "en", "ab"[i % 10 == 0], None) for i in range(3000)], SCHEMA)
    weights = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 1, 8.0).otherwise(1.0).alias("weight"))
    rows = [r for r in mix_sources(docs, quality=weights).collect() if r["source"] == "a"]
    most = max(r["repeats"] for r in rows)
    chosen = Counter(r["doc_id"] % 2 for r in rows if r["repeats"] == most)
    assert min(r["repeats"] for r in rows) < most and chosen[1] > 1.2 * chosen[0]
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_neighbours_are_found_and_exactly_scored(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(40, 16))
    points = (centres[random.integers(0, 40, 6000)] + 0.4 * random.normal(size=(6000, 16))).astype(np.float32)
    points[1000:1500] = points[1000]  # a vector with many copies
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(7000, None), (7100, [0.0] * 16), (7200, [float("nan")] * 16), (7300, [None] * 16), (7400, [1.0]), (7500, [float("inf")] * 16)]
    got = defaultdict(list)
    for r in nearest_neighbours(spark.createDataFrame([*rows, *odd], "vec_id bigint, embedding array<float>"), F.col("id") % 100 == 0).collect():
        got[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    exact, found = points.astype(float), 0
    assert set(got) == set(range(0, 6000, 100))
    for q, near in got.items():
        distance = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(6000), distance))[:10]
        near.sort()
        assert [n[0] for n in near] == list(range(1, 11))
        assert [n[2] for n in near] == pytest.approx([distance[n[1]] for n in near])
        assert [n[1:] for n in near] == sorted((n[1:] for n in near), key=lambda n: (n[1], n[0]))
        found += len({n[1] for n in near} & set(best.tolist()))
    assert found >= 0.9 * 10 * len(got)


def test_few_vectors_give_all_candidates(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (100, [1.0, 0.0]), (3, [0.0, 2.0])], "vec_id bigint, embedding array<float>")
    got = [tuple(r) for r in nearest_neighbours(df, F.col("id") % 100 == 0).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 100, 0.0), (0, 2, 3, pytest.approx(5**0.5)), (100, 1, 0, 0.0), (100, 2, 3, pytest.approx(5**0.5))]
    assert nearest_neighbours(df.filter("false"), F.lit(True)).count() == 0
    shorter = spark.createDataFrame([(200, [3.0]), (201, [1.0]), (202, [2.5])], df.schema)
    both = nearest_neighbours(df.union(shorter), F.col("id") % 100 == 0).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in both] == [*got, (200, 1, 202, 0.5), (200, 2, 201, 2.0)]


def test_blocks_of_rows_and_queries_change_nothing(spark, monkeypatch):
    rows = [(i, [1.0 + i * 37 % 101, 1.0 + i * 53 % 97]) for i in range(400)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    search = lambda: sorted(tuple(r) for r in nearest_neighbours(df, F.col("id") % 5 == 0, k=3).collect())
    whole = search()
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 25)
    assert len(whole) == 240 and search() == whole


def test_parts_are_balanced():
    links = np.random.default_rng(1).integers(0, 1000, (1000, 5))
    assert np.bincount(balanced_parts(links, 8)).max() <= 125 * 1.05 + 1


def test_neighbouring_curve_places_are_neighbouring_cells():
    cells = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1).T
    index = hilbert_index(cells, 3)
    assert sorted(index.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_have_equal_bytes_and_gapless_slots(spark, scratch):
    docs = spark.createDataFrame([*mixed_rows(), (9000, None, None, "a", None), (9001, "é", "de", None, None)], SCHEMA)
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    shards = defaultdict(list)
    for r in assign_shards(docs).collect():
        assert r["size"] == len(texts[r["doc_id"]]) + 1 and r["text_crc32"] == crc32(texts[r["doc_id"]])
        shards[r["shard"]].append((r["slot"], r["size"]))
    sizes = [sum(s for _, s in rows) for rows in shards.values()]
    assert sorted(shards) == list(range(16)) and max(sizes) - min(sizes) <= 2 * max(map(len, texts.values()))
    assert all(sorted(slot for slot, _ in rows) == list(range(len(rows))) for rows in shards.values())
    write_shards(docs, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == len(texts)
    empty = spark.createDataFrame([], SCHEMA)
    assert assign_shards(empty).count() == 0 and with_shards(empty).columns == [*docs.columns, "shard"]


def test_pipeline_over_tables_with_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns = docs.columns
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, odd)
        assert docs.columns == (columns if k < 4 else [*columns, "shard"])
        docs = docs.checkpoint()
        assert docs.count() > 100
