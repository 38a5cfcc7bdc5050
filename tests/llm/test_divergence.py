"""Term differences between sources against a plain count, and the transducer against a dictionary."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from ratedesk.llm import divergence
from ratedesk.llm.divergence import shares, source_divergence
from ratedesk.llm.transducer import build_transducer, positions

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n int, term string"


def expected(rows):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = TERM.findall(lower)
        docs[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
        groups[lang or ""].add(source or "")
    out = []
    for lang, sources in groups.items():
        kept = sorted((w for w, n in docs[lang].items() if n >= 3), key=lambda w: w.encode())
        share = {}
        for source in (*sources, None):
            c = counts[lang, source] if source is not None else sum((counts[lang, s] for s in sources), Counter())
            total = sum(c[w] for w in kept) + len(kept)
            share[source] = {w: 1 + 10**9 * (c[w] + 1) // total for w in kept}
        for s in sources:
            p = share[s]
            pairs = [(-sum((p[w] - q) ** 2 // q for w, q in share[t].items()), t.encode()) for t in sources if t != s]
            terms = [(-((p[w] - q) ** 2 // q), w.encode()) for w, q in share[None].items() if counts[lang, s][w] and p[w] > q]
            for part, items in (("pair", pairs), ("term", sorted(terms)[:200])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(items), 1)]
    return sorted(out)


def made_up(n):
    pick = random.Random(3)
    words = ["".join(pick.choices("abCDé中", k=pick.randint(1, 4))) for _ in range(900)]
    rows = []
    for i in range(n):
        text = " ".join(words[int(pick.random() ** 2 * 900)] + pick.choice(["", "", "'s", "-x9", "\x7f", "\U0001f600"]) for _ in range(pick.randint(0, 60)))
        rows.append((i, text, pick.choice(["en", "de", None]), pick.choice(["a", "a", "b", "ü", "", None]), 1, "t"))
    return rows


def test_values_and_ranks_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(divergence, "RANGE_TERMS", 100)  # several ranges even for these few terms
    rows = made_up(400)
    rows += [(1, None, "en", "silent", 1, "t"), (2, "only here", "fr", "x", 1, "t"), (2, "", "fr", "y", 1, "t"), rows[0], rows[0]]
    got = sorted(tuple(r) for r in source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect())
    assert got == expected(rows)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_transducer_numbers_words_in_order():
    pick = random.Random(1)
    words = sorted({"".join(pick.choices("abcé", k=pick.randint(1, 9))).encode() for _ in range(5000)} | {b"a" * 3000})
    transducer = build_transducer(words)
    assert positions(transducer, words).tolist() == list(range(len(words)))
    others = [w + b"x" for w in words[:50]] + [w[:-1] for w in words if w[:-1] not in words and len(w) > 1][:50] + [b""]
    assert set(positions(transducer, others).tolist()) == {-1}
    assert positions(build_transducer([]), [b"a"]).tolist() == [-1] and positions(transducer, []).tolist() == []


def test_equal_endings_share_their_states():
    words = sorted(a + b for a in (b"b", b"c", b"d") for b in (b"ait", b"aiting", b"oat"))
    one, three = build_transducer([w for w in words if w[:1] == b"b"]), build_transducer(words)
    assert len(three.keys) == len(one.keys) + 2


def test_shares_are_exact_for_huge_counts():
    counts, total = np.array([[0, 1, 10**12, 10**13 - 5]]), np.array([10**13])
    assert shares(counts, total).tolist() == [[1 + 10**9 * (c + 1) // 10**13 for c in counts[0].tolist()]]
