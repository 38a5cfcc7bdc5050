"""Deduplication of documents, lines and passages, and the search for test items."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from ratedesk.llm.contamination import contaminated, drop_contaminated, word_shingles
from ratedesk.llm.hashing import shingle_hashes, word_hashes
from ratedesk.llm.lines import drop_repeated_lines
from ratedesk.llm.near_duplicates import aligned_similarity, drop_near_duplicates, labelled_shingles, near_duplicate_classes
from ratedesk.llm.passages import drop_repeated_passages
from tests.llm.rows import SCHEMA, edited, prose, table


def test_word_hashes_follow_the_words():
    text = "Straße 12, école ÉCOLE école_x — 東京 x"
    words = re.findall(r"[^\W_]+", "straße 12 école école école x 東京 x")
    hashes = word_hashes(text)
    assert len(hashes) == len(words)
    assert [[a == b for b in hashes] for a in hashes] == [[a == b for b in words] for a in words]
    assert len(word_hashes(None)) == len(word_hashes(" .,_")) == 0
    assert len(shingle_hashes(word_hashes("a b c"), 5)) == 1


def longest_common_subsequence(a, b) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], last + 1 if x == y else max(row[j + 1], row[j])
    return row[-1]


@pytest.mark.parametrize("seed", range(30))
def test_alignment_equals_the_full_table(seed):
    pick = random.Random(seed)
    a = prose(seed, pick.randint(5, 120)).split()
    b = [w for w in a if pick.random() > 0.02]
    if seed % 3 == 0:
        b = b[len(b) // 2 :] + b[: len(b) // 2]
    x, y = labelled_shingles(" ".join(a)), labelled_shingles(" ".join(b))
    common = longest_common_subsequence(x.tolist(), y.tolist())
    expected = common / (len(x) + len(y) - common)
    assert aligned_similarity(x, y) == pytest.approx(expected if expected >= 0.8 else 0.0)


def test_near_copies_share_a_class_and_others_do_not(spark):
    texts = {i: prose(i, 300) for i in range(10, 30)}
    texts |= {100 + i: edited(texts[10 + i % 4], 90 + i) for i in range(40)}  # near copies of four texts
    texts |= {200: texts[15], 201: texts[15].upper(), 202: edited(texts[16], 8), 300: None, 301: "", 302: "", 303: "two words", 304: "Two  words!"}
    common = prose(999, 60)
    texts |= {400 + i: f"{prose(400 + i, 100)} {common}" for i in range(30)}  # a shared passage alone is no copy
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(table(spark, texts)).collect()}
    expected = {i: i for i in texts} | {100 + i: 10 + i % 4 for i in range(40)} | {200: 15, 201: 15, 304: 303}
    assert got == expected


def reworded(text: str, seed: int, words: int) -> str:
    """The text with some words, drawn at random, replaced by new ones."""
    parts, pick = text.split(), random.Random(seed)
    for at in pick.sample(range(len(parts)), words):
        parts[at] = f"new{seed}x{at}"
    return " ".join(parts)


@pytest.mark.parametrize("block", [100_000, 2_000])
def test_copies_edited_apart_follow_their_original(spark, monkeypatch, block):
    monkeypatch.setattr("ratedesk.llm.near_duplicates.BLOCK_SHINGLES", block)
    original = prose(1, 300)
    texts = {i: original if i == 30 else reworded(original, i, 5) for i in range(60)}
    # Two groups whose originals share most of their text: only one of them can hold the hub of a common bucket.
    base = prose(2, 300)
    for start in (100, 200):
        other = reworded(base, start, 12)
        texts |= {start + i: other if i == 15 else " ".join(reworded(other, start + i, 5).split()) for i in range(30)}
    words = {i: labelled_shingles(t) for i, t in texts.items()}
    expected = {i: i for i in texts}
    for a, b in itertools.combinations(texts, 2):
        if expected[a] != expected[b] and aligned_similarity(words[a], words[b]):
            low, high = sorted((expected[a], expected[b]))
            expected = {i: low if c == high else c for i, c in expected.items()}
    assert set(expected.values()) == {0, 100, 200}
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(table(spark, texts)).collect()}
    assert got == expected


def test_one_document_of_each_class_stays(spark):
    text = prose(1, 100)
    docs = table(spark, [(5, text), (3, edited(text, 80)), (9, prose(2, 50)), (9, prose(2, 50)), (None, text), (None, None), (7, None)])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["3", "7", "9", "None"]
    empty = spark.createDataFrame([], SCHEMA)
    assert drop_near_duplicates(empty).count() == near_duplicate_classes(empty).count() == 0


def test_repeated_line_chunks_go_and_nothing_else(spark):
    shared = "\n".join(f"shared line {i} {prose(i, 6)}".replace("\n", " ") for i in range(40))
    own = {i: "\n".join(prose(50 * i + j, 8).replace("\n", " ") for j in range(10)) for i in range(1, 5)}
    texts = {1: own[1], 2: f"{own[2]}\n{shared}", 3: f"one line more\n{own[3]}\n{shared}\n{own[4]}", 4: own[4] + "\n\n", 5: None, 6: "", 7: "\n\n\n\n\n\n"}
    got = {r["doc_id"]: r for r in drop_repeated_lines(table(spark, texts)).collect()}
    assert [got[i]["text"] for i in (1, 2, 5, 6, 7)] == [texts[1], texts[2], "", "", texts[7]]
    assert 30 <= got[3]["removed_lines"] <= 40
    for i, row in got.items():
        lines = (texts[i] or "").split("\n")
        assert len(lines) - row["removed_lines"] == (len(row["text"].split("\n")) if row["text"] or lines == [""] else 0)
    kept = [line for r in got.values() for line in r["text"].split("\n")]
    assert set(kept) == {line for t in texts.values() for line in (t or "").split("\n")}
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_short_repeated_runs_go_whole(spark):
    line = lambda i: " ".join(prose(i, 6).split())
    runs = [[line(100 * n + i) for i in range(n)] for n in range(1, 9)]
    first = {n: "\n".join([line(2000 + n), *run, line(3000 + n)]) for n, run in enumerate(runs, 1)}
    later = {10 + n: "\n".join([line(4000 + n), *run, line(5000 + n)]) for n, run in enumerate(runs, 1)}
    texts = first | later | {30: first[5], 31: "a\na\na", 32: "b\nb\nb\nb\nb"}
    got = {r["doc_id"]: r for r in drop_repeated_lines(table(spark, texts)).collect()}
    assert {n: got[n]["text"] for n in first} == first
    assert got[11]["text"] == later[11]  # one line between others is no run
    for n in range(2, 9):
        assert got[10 + n]["text"] == f"{line(4000 + n)}\n{line(5000 + n)}"
        assert (got[10 + n]["removed_chunks"], got[10 + n]["removed_lines"]) == (1, n)
    assert [got[i]["text"] for i in (30, 31, 32)] == ["", "a\na\na", "b\nb"]


def test_copied_passages_go_and_clean_texts_stay(spark):
    passage = " ".join(prose(77, 70).split())
    texts = {i: f"{prose(i, 40 + 7 * i)} {passage if i % 3 == 0 else ''} {prose(500 + i, 60)}" for i in range(1, 16)}
    texts |= {90: None, 91: "", 92: f"{passage} and {passage}", 93: texts[1]}
    docs = table(spark, [*texts.items(), (None, texts[1]), (None, passage)])
    got = {r["doc_id"]: r for r in drop_repeated_passages(docs).collect() if r["doc_id"] is not None}
    copies = [i for i in texts if i > 3 and (i % 3 == 0 and i < 16 or i == 92)]
    for i, row in got.items():
        text = texts[i] or ""
        cut = [0, *itertools.chain(*((s["start"], s["end"]) for s in row["removed"])), len(text)]
        assert row["text"] == "".join(text[a:b] for a, b in zip(cut[::2], cut[1::2], strict=True))
        if i in copies:
            assert passage not in row["text"] and row["removed_chars"] > 0.6 * len(passage)
        elif i != 93:
            assert row["text"] == text
    assert len(got[93]["text"]) < 0.1 * len(texts[93])
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_contained_items_equal_brute_force(spark):
    items = {i: prose(1000 + i, 12 + i) for i in range(30)} | {50: "too short", 51: None, 52: ""}
    texts = {i: f"{prose(i, 30 * i)} {edited(items[i], 25) if i % 2 else items[i].upper()} {prose(90 + i, 400)}" for i in range(30)}
    texts |= {40: None, 41: "", 42: "too short", 43: " ".join(map(str, items.values()))}
    bench = spark.createDataFrame([*items.items(), (3, items[3])], "item_id int, text string")
    docs = table(spark, texts)
    got = {(r["doc_id"], r["item_id"]): r["containment"] for r in contaminated(docs, bench).collect()}
    expected = {}
    for (d, text), (i, item) in itertools.product(texts.items(), items.items()):
        own, wanted = word_shingles(text), word_shingles(item)
        if wanted and len(own & wanted) >= 0.8 * len(wanted) - 1e-9:
            expected[d, i] = len(own & wanted) / len(wanted)
    assert got == pytest.approx(expected) and len(expected) > 40
    assert sorted(r["doc_id"] for r in drop_contaminated(docs, bench).collect()) == sorted(set(texts) - {d for d, _ in expected})
    assert contaminated(docs, bench.filter("false")).count() == contaminated(docs.filter("false"), bench).count() == 0


def test_large_item_tables_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("ratedesk.llm.contamination.BLOCK_BYTES", 500)
    items = {i: prose(i, 20) for i in range(20)}
    bench = spark.createDataFrame(list(items.items()), "item_id int, text string")
    found = contaminated(table(spark, {i: f"x {t} y" for i, t in items.items()}), bench)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(i, i) for i in items]
