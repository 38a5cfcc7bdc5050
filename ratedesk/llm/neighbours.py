"""Approximate nearest neighbours by learned partitions of the vector space.

On a bounded sample, a graph links each vector to its nearest ones, and the graph
is cut into many small parts of equal size that keep neighbours together. A small
neural classifier learns to name the parts of a vector's neighbours. It then
places every row of the table in one part and compares each query exactly with
the rows of its most probable parts. Neighbouring parts are bundled into tasks,
so that a query travels once for each bundle and not for each part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratedesk.session import ship_package, staged

#: Vectors that train the partitions, links of each in the graph, and hidden units of the classifier.
SAMPLE_ROWS, GRAPH_LINKS, HIDDEN = 6000, 10, 128
#: Vectors of the sample in a part, and most parts. Small parts leave out far rows best.
PART_SAMPLE, MOST_PARTS = 6, 1024
#: A query visits this share of the parts, and this many times their number's square root more, as fewer
#: parts are told apart less surely. Vectors without clusters need that for a recall of 0.9.
VISITED, MARGIN = 0.3, 3
#: Rows aimed at in a bundle of parts, and fewest bundles.
BUNDLE_ROWS, FEWEST_BUNDLES = 5000, 8
#: Most rows, and about as many queries, that one task compares at once.
BLOCK_ROWS = 10_000


def nearest(queries: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and exact Euclidean distances of the ``k`` nearest rows; ties go to the earlier row."""
    k = min(k, len(rows))
    squares = np.einsum("ij,ij->i", rows, rows)
    places, distances = np.empty((len(queries), k), np.int64), np.empty((len(queries), k))
    for at in range(0, len(queries), 128):
        part = queries[at : at + 128]
        rough = squares - 2 * part @ rows.T
        limit = np.partition(rough, k - 1, axis=1)[:, k - 1]
        slack = 1e-9 * (squares.max() + np.einsum("ij,ij->i", part, part))
        for i, q in enumerate(part):
            near = np.flatnonzero(rough[i] <= limit[i] + slack[i])
            exact = np.sqrt(((rows[near] - q) ** 2).sum(axis=1))
            best = np.lexsort((near, exact))[:k]
            places[at + i], distances[at + i] = near[best], exact[best]
    return places, distances


def balanced_parts(links: np.ndarray, parts: int, passes: int = 12) -> np.ndarray:
    """Cut a neighbour graph (row i lists the links of vertex i) into parts of equal size.

    Parts first grow one after another from a vertex through its links. Then
    vertices move to the part that holds most of their neighbours while that part
    has room (5 % above the mean).
    """
    n = len(links)
    around: list[list[int]] = [list(row) for row in links.tolist()]
    for i, row in enumerate(links.tolist()):
        for j in row:
            around[j].append(i)
    part, size = np.full(n, -1), -(-n // parts)
    unseen = iter(range(n))
    for p in range(parts):
        front, room = [], size
        while room:
            while front and part[front[0]] >= 0:
                front.pop(0)
            start = front.pop(0) if front else next((v for v in unseen if part[v] < 0), None)
            if start is None:
                break
            part[start], room = p, room - 1
            front.extend(v for v in around[start] if part[v] < 0)
    filled, most = np.bincount(part, minlength=parts), int(size * 1.05) + 1
    for _ in range(passes):
        moved = 0
        for v in range(n):
            votes = np.bincount(part[around[v]], minlength=parts)
            votes[filled >= most] = 0
            best = int(votes.argmax())
            if best != part[v] and votes[best] > (part[around[v]] == part[v]).sum():
                filled[part[v]] -= 1
                filled[best] += 1
                part[v], moved = best, moved + 1
        if not moved:
            break
    return part


class Router:
    """A network with one hidden layer that gives the probability of each part."""

    def __init__(self, rows: np.ndarray, goals: np.ndarray, epochs: int = 40, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        self.mean, self.scale = rows.mean(axis=0), rows.std() + 1e-12
        shapes = [(rows.shape[1], HIDDEN), (HIDDEN,), (HIDDEN, goals.shape[1]), (goals.shape[1],)]
        self.weights = [random.normal(0, np.sqrt(2 / s[0]), s) if len(s) == 2 else np.zeros(s) for s in shapes]
        first, second, step = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes], 0
        for epoch in range(epochs):
            order = random.permutation(len(rows))
            for at in range(0, len(rows), 256):
                batch = order[at : at + 256]
                x, step = (rows[batch] - self.mean) / self.scale, step + 1
                hidden = np.maximum(x @ self.weights[0] + self.weights[1], 0)
                error = (self._softmax(hidden @ self.weights[2] + self.weights[3]) - goals[batch]) / len(batch)
                back = (error @ self.weights[2].T) * (hidden > 0)
                slopes = [x.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
                for w, g, m, v in zip(self.weights, slopes, first, second, strict=True):  # Adam
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.003 * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        x = np.exp(x - x.max(axis=1, keepdims=True))
        return x / x.sum(axis=1, keepdims=True)

    def parts(self, rows: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most probable parts of each row, most probable first."""
        hidden = np.maximum((rows - self.mean) / self.scale @ self.weights[0] + self.weights[1], 0)
        scores = hidden @ self.weights[2] + self.weights[3]
        return scores.argmax(axis=1)[:, None] if count == 1 else np.argsort(-scores, axis=1, kind="stable")[:, :count]


def train_router(sample: np.ndarray, parts: int) -> Router:
    links = nearest(sample, sample, GRAPH_LINKS + 1)[0][:, 1:]
    part = balanced_parts(links, parts)
    goals = 0.5 * np.eye(parts)[part]
    for linked in links.T:
        goals[np.arange(len(sample)), part[linked]] += 0.5 / links.shape[1]
    return Router(sample, goals)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` as doubles, without null, zero or non-finite vectors."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, id_col, score)``: for each row where ``is_query`` holds, its ``k`` nearest other rows.

    ``is_query`` is a condition on the column ``id``. ``score`` is the Euclidean
    distance in double precision; ties go to the smaller id. Vectors that are
    null or zero, or hold null or non-finite values, take no part. Vectors of
    different length have no distance, so each length is searched on its own.
    Equal vectors are searched and compared once.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = usable_vectors(vectors, id_col, vector_col)
    lengths = sorted(r[0] for r in usable.select(F.size("vector")).distinct().collect())
    found = [_nearest_of_length(usable.filter(F.size("vector") == n), is_query, k, id_col) for n in lengths]
    schema = f"query_id bigint, rank int, `{id_col}` bigint, score double"
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], schema)


def _nearest_of_length(vectors: DataFrame, is_query, k: int, id_col: str) -> DataFrame:
    rows = vectors.withColumn("key", F.xxhash64("vector"))
    # A query needs at most k + 1 rows of one vector, itself included, so later copies cannot matter.
    place = F.row_number().over(Window.partitionBy("key", "vector").orderBy("id"))
    rows = staged(rows.withColumn("copy", place).filter(F.col("copy") <= k + 1).drop("copy"), "vectors")
    queries = vectors.filter(is_query).withColumn("key", F.xxhash64("vector"))
    queries = staged(queries, "queries")
    asks = 1 + queries.count() // BLOCK_ROWS
    distinct = rows.groupBy("key", "vector").agg(F.min("id").alias("id"))
    total = distinct.count()
    share = min(1.0, SAMPLE_ROWS / total)
    drawn = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = np.array([r["vector"] for r in distinct.filter(drawn).select("vector").toLocalIterator()])
    parts = max(1, min(len(sample) // PART_SAMPLE, MOST_PARTS))
    router = train_router(sample, parts) if parts > 1 else None
    visited = min(parts, int(np.ceil(parts * VISITED + MARGIN * np.sqrt(parts))))
    bundles = min(parts, max(total // BUNDLE_ROWS, FEWEST_BUNDLES))
    bundle = lambda part: F.floor(part * F.lit(bundles) / F.lit(parts)).cast("int")

    def placed(count: int):
        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    chosen = router.parts(np.stack(batch["vector"]), count) if router else np.zeros((len(batch), 1), int)
                    yield batch.assign(part=list(chosen))
        return place

    kind = "key bigint, vector array<double>"
    index = rows.mapInPandas(placed(1), "id bigint, vector array<double>, key bigint, part array<int>").withColumn("part", F.col("part")[0])
    index = staged(index.withColumn("bundle", bundle(F.col("part"))), "index")
    sizes = index.groupBy("bundle").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    index = index.join(F.broadcast(sizes), "bundle").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    index = index.withColumn("ask", F.explode(F.sequence(F.lit(0), F.lit(asks - 1))))
    asked = queries.select("key", "vector").distinct().mapInPandas(placed(visited), f"{kind}, part array<int>")
    asked = asked.withColumn("bundle", F.explode(F.array_distinct(F.transform("part", bundle))))
    asked = asked.withColumn("part", F.filter("part", lambda p: bundle(p) == F.col("bundle")))
    asked = asked.join(F.broadcast(sizes), "bundle").withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
    asked = asked.withColumn("ask", F.pmod("key", F.lit(asks)).cast("int"))

    def compared(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("id")
        part, ids = found["part"].to_numpy(), found["id"].to_numpy()
        rows, near = np.stack(found["vector"]) if len(found) else None, []
        for key, vector, visits in zip(asked["key"], asked["vector"], asked["part"], strict=True):
            within = np.flatnonzero(np.isin(part, visits))
            if len(within):
                places, scores = nearest(vector[None], rows[within], k + 1)
                near += [(key, vector, i, score) for i, score in zip(ids[within[places[0]]], scores[0], strict=True)]
        return pd.DataFrame(near, columns=["key", "vector", "id", "score"])

    task = ["bundle", "block", "ask"]
    pairs = asked.select(*task, "key", "vector", "part").groupBy(*task).cogroup(index.select(*task, "id", "vector", "part").groupBy(*task))
    near = pairs.applyInPandas(compared, f"{kind}, id bigint, score double")
    best = F.row_number().over(Window.partitionBy("key", "vector").orderBy("score", "id"))
    near = near.withColumn("place", best).filter(F.col("place") <= k + 1)
    matched = queries.select(F.col("id").alias("query_id"), "key", "vector").join(near, ["key", "vector"]).filter("query_id != id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return matched.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
