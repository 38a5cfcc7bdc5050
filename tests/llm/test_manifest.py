"""The dataset manifest against a plain recursive tree."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from ratedesk.llm.manifest import build_manifest, missing_nodes, prove

COLUMNS = ("doc_id", "lang", "text")
SCHEMA = "doc_id bigint, lang string, text string, got string, `index` int, tree string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climbed(nodes, at, own):
    """Siblings of node ``at`` up to the root, the root, and the root with ``own`` in its place."""
    siblings = []
    while len(nodes) > 1:
        run = nodes[at // 8 * 8 : at // 8 * 8 + 8]
        siblings += run[: at % 8] + run[at % 8 + 1 :]
        own = digest("".join(run[: at % 8] + [own] + run[at % 8 + 1 :]))
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        at //= 8
    return siblings, nodes[0], own


def expected(rows):
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: sorted(((r[0] is not None, r[0] or 0, leaf(*r[:3]), leaf(r[0], r[1], r[3])) for r in rows if r[1] == x)) for x in langs}
    subroots = [climbed([x[2] for x in trees[lang]], 0, "")[1] for lang in langs]
    out = []
    for place, lang in enumerate(langs):
        for at, (known, doc, own, got) in enumerate(trees[lang]):
            below, subroot, folded = climbed([x[2] for x in trees[lang]], at, got)
            above, root, folded = climbed(subroots, place, folded)
            out.append((doc if known else None, own, subroot, root, digest("".join(below + above)), folded, folded == root))
    return sorted(out, key=str)


def rows_of(n):
    """Made-up texts in languages of very different size, some altered on their way."""
    rows = []
    for i in range(n):
        lang = None if i % 50 == 0 else "én" if i % 50 == 1 else f"x{i % 23}" if i % 7 == 0 else "en"
        text = None if i % 31 == 0 else "" if i % 37 == 0 else f"Text Ä {i}"
        rows.append((i, lang, text, text.lower() if text and i % 3 == 0 else text, 1, "t"))
    return rows


def proved(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    return sorted((tuple(r) for r in prove(build_manifest(docs, COLUMNS, received={"text": "got"})).collect()), key=str)


def test_proofs_equal_a_recursive_tree(spark):
    rows = rows_of(5200)  # the largest language needs more than one partition of leaves
    rows += [rows[5], rows[5], (5, "en", "other", "other", 1, "t"), (None, "en", "no id", None, 1, "t")]
    assert proved(spark, rows) == expected(rows)


def test_small_and_empty_tables(spark):
    one = [(1, None, "alone", "alone", 1, "t")]
    assert proved(spark, one) == expected(one) == [(1, (d := leaf(1, None, "alone")), d, d, digest(""), d, True)]
    assert proved(spark, []) == []


def test_any_part_of_the_leaves_can_be_proved(spark):
    manifest = build_manifest(spark.createDataFrame(rows_of(5200), SCHEMA), COLUMNS)
    some = prove(manifest, manifest.leaves.filter(F.col("id") % 997 == 3)).collect()
    every = {r["id"]: r for r in prove(manifest).collect()}
    assert len(some) == 6 and all(r == every[r["id"]] and r["verified"] for r in some)


def test_only_missing_nodes_are_asked_for():
    def asked(known, width):
        return [x.tolist() for x in missing_nodes(np.array(known), width)]

    assert asked(range(20), 20) == [[], []]
    assert asked([0, 1, 9], 20) == [[2, 3, 4, 5, 6, 7, 8, 10, 11, 12, 13, 14, 15], [2]]
    assert asked([16], 17) == [[], [0, 1]]
    assert asked([0], 1) == []
