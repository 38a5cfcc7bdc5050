"""Repeated lines: what goes must stand elsewhere, whatever the documents look like."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ratedesk.llm.lines import drop_repeated_lines
from tests.llm.rows import table


def pairs_of(text):
    lines = text.split("\n")
    return [p for p in zip(lines, lines[1:], strict=False) if any(x.strip() for x in p)]


@pytest.mark.parametrize("seed", range(4))
def test_repeated_pairs_stay_together_once(spark, seed):
    """Against a count of every two successive lines: repeated ones still stand somewhere, and few stand twice."""
    pick = random.Random(seed)
    blocks = [[f"{pick.random()}" for _ in range(pick.randint(1, 40))] for _ in range(12)]
    texts = {}
    for i in range(60):
        parts = [[f"own {i} {pick.random()}"] if pick.random() < 0.4 else (b := pick.choice(blocks))[pick.randint(0, len(b) // 2) :] for _ in range(pick.randint(0, 6))]
        texts[i] = "\n".join(line for part in parts for line in part)
    texts |= {70: None, 71: "\n\n\n", 72: texts[5], 73: " \n"}
    got = {r["doc_id"]: r for r in drop_repeated_lines(table(spark, texts)).collect()}
    before = Counter(p for t in texts.values() for p in pairs_of(t or ""))
    after = Counter(p for r in got.values() for p in pairs_of(r["text"]))
    assert not {p for p, n in before.items() if n > 1} - after.keys()
    assert {line for t in texts.values() for line in (t or "").split("\n")} == {line for r in got.values() for line in r["text"].split("\n")}
    again = lambda counts: sum(n - 1 for n in counts.values())
    assert again(after) < 0.25 * again(before)
    assert got[72]["text"] == ""


def test_a_shorter_run_elsewhere_does_not_break_a_longer_one(spark):
    texts = {1: "x\nb\nc", 2: "a\nb\nc\ny", 3: "a\nb\nc\ny", 11: "p\nq\nz", 12: "w\nq\nr", 13: "p\nq\nr", 14: "p\nq\nr"}
    got = {r["doc_id"]: r["text"] for r in drop_repeated_lines(table(spark, texts)).collect()}
    assert got == texts | {3: "", 14: ""}


def test_rows_are_told_apart_by_their_text(spark):
    run = "one\ntwo\nthree"
    rows = [(1, run), (5, f"mine\n{run}"), (5, "one\nclean\ntwo"), (None, "other\nclean"), (None, f"own\n{run}")]
    got = Counter((r["doc_id"], r["text"]) for r in drop_repeated_lines(table(spark, rows)).collect())
    assert got == Counter([(1, ""), (5, "mine"), (5, "one\nclean\ntwo"), (None, "other\nclean"), (None, f"own\n{run}")])
