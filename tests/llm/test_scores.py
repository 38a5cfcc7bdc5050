"""Language-model and toxicity scores, and personal data."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratedesk.llm.language_model import SMOOTHING, cross_entropy_difference, pack, unpack
from ratedesk.llm.personal_data import KINDS, find_spans, luhn, personal_data, span_digest
from ratedesk.llm.toxicity import toxicity_scores
from tests.llm.rows import SCHEMA, prose, table


def losses(texts: dict, target: set) -> dict:
    """The two models spelt out with dictionaries of words."""
    tokens = {i: ["<", *re.findall(r"[^\W_]+", (t or "").lower()), ">"] for i, t in texts.items()}
    counts = {}
    for name, ids in (("target", target), ("every", set(texts))):
        grams = Counter(g for i in ids for g in [*tokens[i], *zip(tokens[i], tokens[i][1:], strict=False)])
        counts[name] = grams, sum(len(tokens[i]) for i in ids)
    words = len({w for t in tokens.values() for w in t})
    out = {}
    for i, own in tokens.items():
        mine = Counter([*own, *zip(own, own[1:], strict=False)])
        result = []
        for name, (grams, total) in counts.items():
            scale = counts["target"][1] / total
            left = lambda g, grams=grams, name=name, scale=scale, mine=mine, i=i: scale * (grams[g] - mine[g] * (name == "every" or i in target))
            chances = [(left((v, w)) + SMOOTHING * (left(w) + 1) / (scale * total + words + 1)) / (left(v) + SMOOTHING) for v, w in zip(own, own[1:], strict=False)]
            result.append(-sum(map(math.log, chances)) / len(chances))
        out[i] = result
    return out


@pytest.mark.parametrize("block", [8_000_000, 300])
def test_losses_equal_models_of_dictionaries(spark, monkeypatch, block):
    monkeypatch.setattr("ratedesk.llm.language_model.BLOCK_CHARS", block)
    vocabulary = prose(3, 40).split()
    texts = {i: " ".join(vocabulary[(i * j * j + j) % (20 + i % 20)] for j in range(5 + 3 * i)) for i in range(40)} | {50: None, 51: "", 52: "unseen"}
    target = {i for i in texts if i % 3 == 0}
    docs = table(spark, texts)
    got = {r["doc_id"]: r for r in cross_entropy_difference(docs, docs.filter("doc_id % 3 = 0").select("doc_id")).collect()}
    for i, (a, b) in losses(texts, target).items():
        if i in (50, 51):
            assert got[i]["score"] is None and got[i]["tokens"] == 0
        else:
            assert (got[i]["target_loss"], got[i]["background_loss"], got[i]["score"]) == pytest.approx((a, b, a - b))
    assert cross_entropy_difference(spark.createDataFrame([], SCHEMA), docs.select("doc_id")).count() == 0
    assert cross_entropy_difference(docs, docs.filter("false").select("doc_id")).filter("score is not null").count() == 0


@given(st.lists(st.integers(0, 2**64 - 1)))
def test_packed_values_come_back(values):
    assert unpack(pack(values)).tolist() == values


def test_toxic_documents_are_told_apart_on_held_out_ids(spark):
    # Made-up insults and neutral prose.
    insults = ["you idiot", "such scum", "zorblat", "zorbling", "pathetic loser"]
    texts = {i: f"{prose(i, 40)} {' '.join(insults[(i + k) % 5] for k in range(3)) if i % 3 == 0 else 'thank you'} {prose(-i, 40)}" for i in range(1, 1500)}
    labels = spark.createDataFrame([(i, int(i % 3 == 0), 1) for i in texts], "doc_id bigint, toxic int, quality int")
    docs = table(spark, [*texts.items(), (5000, None), (5001, ""), (None, "fine words")])
    rows = toxicity_scores(docs, labels).collect()
    assert len(rows) == len(texts) + 3
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 5000]
    assert len(held) > 200 and sum(r["predicted"] == (r["doc_id"] % 3 == 0) for r in held) >= 0.98 * len(held)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)
    assert not any(r["predicted"] for r in rows if r["doc_id"] is None or r["doc_id"] >= 5000)


def test_labels_of_one_kind_give_their_share(spark):
    docs = table(spark, {1: "a", 2: None, 3: "you idiot"})
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert {r["score"] for r in toxicity_scores(docs, none).collect()} == {0.0}
    clean = spark.createDataFrame([(1, 0), (2, None), (3, 0)], "doc_id bigint, toxic int")
    assert {r["score"] for r in toxicity_scores(docs, clean).collect()} == {0.0}


def plain_spans(text: str) -> list:
    """The four counted kinds by regular expressions over the whole text."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    }
    found = [(k, m.start(), m.end()) for k, (rule, valid) in rules.items() for m in re.finditer(rule, text) if valid(m[0])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


# Made-up addresses and numbers in pieces that hypothesis joins at random.
PIECES = ["@", ".", "+", "-", " ", "a", "é", "1", "23", "255", "256", "4111 1111 1111 1111", "+47 22 33 44 55 66", "x.y@mail.example", "10.0.0.1", "(", "0", "٣", "iban ", "http://"]


@settings(max_examples=800, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=25).map("".join))
def test_anchored_search_equals_the_plain_rules(text):
    assert [s for s in find_spans(text) if s[0] in KINDS[:4]] == plain_spans(text)


def test_more_spans_and_their_digest(spark):
    # Made-up personal data.
    text = "é IBAN: DE89 3704 0044 0532 0130 00, see ftp://bob:pw@host and a@b.co"
    docs = table(spark, {1: text, 2: None, 3: ""})
    values = {r["doc_id"]: [(s["kind"], s["value"]) for s in r["found"]] for r in personal_data(docs).collect()}
    assert ("account", "DE89 3704 0044 0532 0130 00") in values[1] and ("userinfo", "bob:pw") in values[1] and ("email", "a@b.co") in values[1]
    got = {r["doc_id"]: r for r in span_digest(personal_data(docs)).collect()}
    base = ",".join(":".join(map(str, s)) for s in plain_spans(text))
    assert got[1]["base_sha256"] == sha256(base.encode()).hexdigest() and got[1]["n_email"] == 1
    assert got[1]["spans"] == ",".join(":".join(map(str, s)) for s in find_spans(text))
    assert [got[i]["spans"] for i in (2, 3)] == ["", ""] and got[2]["base_sha256"] == sha256(b"").hexdigest()
