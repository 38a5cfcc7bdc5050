"""A Merkle manifest of a dataset, and proofs that single rows belong to it.

Every row is a leaf: the SHA-256 digest of its columns. The leaves of a group
(such as a language) form a tree in which eight successive nodes share a parent,
and the roots of all groups form one more tree above them. Digests are lower-case
hex text, and a parent is the digest of its children joined.

Rows are proved a partition at a time. A partition works out which nodes it
cannot derive from its own leaves, fetches these once, derives the inner nodes
that its rows share, and expands the proof of each row from them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratedesk.llm.ordering import running_totals
from ratedesk.session import ship_package, staged

ARITY = 8
#: Levels that one task builds above its run of nodes; a partition of leaves is one such run.
LEVELS = 4
RUN = ARITY**LEVELS
#: Number of the tree above the roots of all groups; groups count from 0.
TOP = -1


class Manifest(NamedTuple):
    """``leaves`` holds one row per dataset row (id, group, ``leaf``, ``received``, ``tree``, ``index``,
    ``width``, ``trees``), ``nodes`` every node by ``(tree, level, index)``, and ``root`` the digest of all."""

    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def row_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row: each value as its UTF-8 byte count, a colon and itself, or ``-`` for a null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def parent(children: list[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def missing_nodes(known: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Level by level, the nodes needed to derive a root from the leaves ``known``, and no others.

    ``width`` is the number of leaves of the tree.
    """
    while width > 1:
        above = np.unique(known // ARITY)
        family = (above[:, None] * ARITY + np.arange(ARITY)).ravel()
        yield np.setdiff1d(family[family < width], known)
        known, width = above, -(-width // ARITY)


def _built(run: pd.DataFrame) -> pd.DataFrame:
    """The nodes above one run of nodes, as far as ``LEVELS`` or the root."""
    run = run.sort_values("index")
    tree, level, first, width = (int(run[c].iloc[0]) for c in ("tree", "level", "index", "width"))
    digests, rows = run["digest"].tolist(), []
    for above in range(level + 1, level + 1 + LEVELS):
        if width == 1:
            break
        digests = [parent(digests[i : i + ARITY]) for i in range(0, len(digests), ARITY)]
        first, width = first // ARITY, -(-width // ARITY)
        rows += [(tree, above, first + i, width, d) for i, d in enumerate(digests)]
    return pd.DataFrame(rows, columns=["tree", "level", "index", "width", "digest"])


def _forest(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees over ``leaves``: ``tree``, ``level``, ``index``, ``width`` of the level, ``digest``."""
    nodes = base = leaves.select("tree", F.lit(0).alias("level"), "index", "width", "digest")
    level = 0
    while not (base := base.filter("width > 1")).isEmpty():
        above = base.groupBy("tree", F.expr(f"index div {RUN}")).applyInPandas(lambda run: _built(run), base.schema)
        above = staged(above, "manifest-nodes")
        nodes, level = nodes.union(above), level + LEVELS
        base = above.filter(F.col("level") == level)
    return nodes


def build_manifest(docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", group_col: str = "lang", received: dict[str, str] | None = None) -> Manifest:
    """The manifest of ``docs`` over ``columns``.

    A group's leaves stand in ascending order of ``id_col`` (null first), then
    of their digests, so rows that repeat an id are leaves of their own. Groups
    stand in ascending order, null first. ``received`` may name, for some of the
    columns, another column with the value that a receiver got; ``received`` of
    the result is the digest with these values. An empty table has no root.
    """
    ship_package(docs.sparkSession)
    arrived = received or {}
    digests = docs.select(
        F.col(id_col).alias("id"),
        F.col(group_col).alias("group"),
        row_digest([F.col(c) for c in columns]).alias("leaf"),
        row_digest([F.col(arrived.get(c, c)) for c in columns]).alias("received"),
    )
    digests = staged(digests, "leaves")
    groups = digests.groupBy("group").agg(F.count("*").alias("width"))
    groups = staged(running_totals(groups, [F.col("group").asc_nulls_first()], "width"), "groups")
    trees = groups.select(F.col("group").alias("_group"), F.col("before_rows").alias("tree"), "width", F.lit(groups.count()).cast("long").alias("trees"))
    known = digests.join(trees, F.col("group").eqNullSafe(F.col("_group"))).drop("_group")
    placed = running_totals(known, [F.col("id").asc_nulls_first(), F.col("leaf")], "width", ["tree"])
    leaves = staged(placed.drop("before_total").withColumnRenamed("before_rows", "index"), "placed-leaves")

    nodes = _forest(leaves.withColumnRenamed("leaf", "digest"))
    roots = nodes.filter("width = 1").select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("index"), "digest")
    top = _forest(staged(roots.withColumn("width", F.lit(groups.count()).cast("long")), "group-roots"))
    root = top.filter("width = 1").first()
    return Manifest(leaves, nodes.union(top), root and root["digest"])


def _requests(leaves: pd.DataFrame) -> pd.DataFrame:
    """Coordinates of all nodes that a partition of leaves has to fetch."""
    tree, width, trees = (int(leaves[c].iloc[0]) for c in ("tree", "width", "trees"))
    part = int(leaves["index"].iloc[0]) // RUN
    asked = []
    for of, known, size in ((tree, np.unique(leaves["index"]), width), (TOP, np.array([tree]), trees)):
        asked += [(tree, part, of, level, i) for level, nodes in enumerate(missing_nodes(known, size)) for i in nodes.tolist()]
    return pd.DataFrame(asked, columns=["for_tree", "part", "tree", "level", "index"])


def _expanded(leaves: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
    """Proofs of a partition's leaves from the nodes it fetched."""
    tree, width, trees = (int(leaves[c].iloc[0]) for c in ("tree", "width", "trees"))
    given: dict[tuple[int, int], dict[int, str]] = {}
    for of, level, index, digest in zip(fetched["tree"], fetched["level"], fetched["index"], fetched["digest"], strict=True):
        given.setdefault((of, level), {})[index] = digest
    nodes = dict(zip(leaves["index"].tolist(), leaves["leaf"], strict=True))
    paths, subroot = {tree: [], TOP: []}, None
    for of, size in ((tree, width), (TOP, trees)):
        while size > 1:
            nodes |= given.get((of, len(paths[of])), {})
            runs: dict[int, list[str]] = {}
            for index in sorted(nodes):
                runs.setdefault(index // ARITY, []).append(nodes[index])
            paths[of].append(runs)
            nodes, size = {i: parent(run) for i, run in runs.items()}, -(-size // ARITY)
        if of == tree:
            subroot = nodes[0]
            nodes = {tree: subroot}
    rows = []
    for index, received in zip(leaves["index"].tolist(), leaves["received"], strict=True):
        proof, folded = [], received
        for at, levels in ((index, paths[tree]), (tree, paths[TOP])):
            for runs in levels:
                at, place = divmod(at, ARITY)
                before, after = runs[at][:place], runs[at][place + 1 :]
                proof += before + after
                folded = parent([*before, folded, *after])
        rows.append((parent(proof), folded))
    proofs, folded = zip(*rows, strict=True)
    return leaves[["id", "leaf"]].assign(subroot=subroot, proof_sha256=proofs, folded_root=folded)


def prove(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """One row per leaf: ``id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root``, ``verified``.

    ``leaves`` may be any part of the manifest's leaves. A proof lists the other
    children of every ancestor, from the leaf up; ``proof_sha256`` is its digest.
    ``folded_root`` is what the received row and the proof add up to.
    """
    leaves = manifest.leaves if leaves is None else leaves
    places = leaves.select("tree", "index", "width", "trees")
    part = F.expr(f"index div {RUN}")
    asked = places.groupBy("tree", part).applyInPandas(lambda run: _requests(run), "for_tree bigint, part bigint, tree bigint, level int, index bigint")
    fetched = staged(asked, "asked-nodes").join(manifest.nodes.drop("width"), ["tree", "level", "index"])
    kind = leaves.schema["id"].dataType.simpleString()
    proofs = leaves.groupBy("tree", part).cogroup(fetched.groupBy("for_tree", "part")).applyInPandas(
        lambda run, nodes: _expanded(run, nodes), f"id {kind}, leaf string, subroot string, proof_sha256 string, folded_root string"
    )
    root = F.lit(manifest.root).cast("string")
    return proofs.select("id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
