"""Connected components of a graph given as an edge table.

Every round replaces each vertex's links by links to the smallest vertex next to
it, first upwards ("large star"), then downwards ("small star"). Paths shrink by
a constant factor per round, so a chain of n vertices needs about log n rounds,
and the loop ends only when the links no longer change. All work is joins and
map-side combined aggregates on the edge table; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratedesk.session import staged


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free checksum of the links."""
    mixed = F.xxhash64("v", "root")
    return tuple(links.agg(F.count("*"), F.bit_xor(mixed), F.sum(mixed % (1 << 31))).first())


def component_roots(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(v, root)`` for every vertex that is not itself the smallest of its component.

    ``edges`` are undirected pairs in columns ``a`` and ``b`` of one orderable
    type. Repeated edges, loops and edges with a null end add nothing. A vertex
    missing from the result is its own root.
    """
    links = staged(
        edges.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("root"), (F.col(a) != F.col(b)).alias("_open"))
        .filter("_open")
        .select("v", "root")
        .distinct(),
        "components",
    )
    mark = _fingerprint(links)
    while mark[0]:
        both = links.union(links.select(F.col("root").alias("v"), F.col("v").alias("root")))
        lowest = both.groupBy("v").agg(F.least(F.min("root"), F.col("v")).alias("low"))
        large = both.join(lowest, "v").filter(F.col("root") > F.col("v")).select(F.col("root").alias("v"), F.col("low").alias("root"))
        lowest = large.groupBy("v").agg(F.min("root").alias("low"))
        ends = F.explode(F.array("v", "root")).alias("v")
        small = large.join(lowest, "v").select(ends, F.col("low").alias("root")).filter(F.col("v") != F.col("root"))
        links = staged(small.distinct(), "components")
        previous, mark = mark, _fingerprint(links)
        if mark == previous:
            break
    return links
