"""Test items inside training documents, by size-partitioned MinHash containment search.

An item counts as found where a document holds at least 80 % of its distinct
five-word shingles, however long the document is. Items are partitioned by their
number of shingles. Each item is represented by its smallest shingle hashes, one
more than its partition's largest item may lack: a document that contains the
item must then hold at least one of them, so the search misses nothing. Every
candidate is verified on the words themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratedesk.llm.hashing import normal, shingle_hashes, word_hashes
from ratedesk.llm.rows import text_mark, without_rows
from ratedesk.session import ship_package, staged

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Bytes of item text sent to the tasks at once; a larger item table is searched in several blocks.
BLOCK_BYTES = 8_000_000

_WORD = re.compile(r"[^\W_]+")


def word_shingles(text: str | None, k: int = SHINGLE_WORDS) -> set[tuple[str, ...]]:
    words = _WORD.findall(normal(text))
    return set(zip(*(words[i:] for i in range(k)), strict=False))


def minima(hashes: np.ndarray, at_least: float = CONTAINMENT) -> np.ndarray:
    """The smallest hashes that stand for an item of ``len(hashes)`` distinct shingles."""
    largest = 2 ** int(np.log2(len(hashes)) + 1) - 1  # partitions are powers of two
    return np.sort(hashes)[: int(largest * (1 - at_least) + 1e-9) + 1]


class ItemIndex:
    """Minima of a block of items, with the items each of them stands for."""

    def __init__(self, items: list[str | None]) -> None:
        self.shingles = [word_shingles(t) for t in items]
        kept = [minima(np.unique(shingle_hashes(word_hashes(t), SHINGLE_WORDS))) if s else np.empty(0, np.uint64) for t, s in zip(items, self.shingles, strict=True)]
        owner = np.repeat(np.arange(len(items)), [len(k) for k in kept])
        hashes = np.concatenate([*kept, np.empty(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner = hashes[order], owner[order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.hashes >> np.uint64(42)] = True

    def found(self, text: str | None) -> list[tuple[int, int, int]]:
        """``(item, shared shingles, item's shingles)`` for every item that the text contains."""
        hashes = shingle_hashes(word_hashes(text), SHINGLE_WORDS)
        hashes = np.unique(hashes[self.maybe[hashes >> np.uint64(42)]])
        first, end = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, "right")
        items = {int(i) for a, b in zip(first, end, strict=True) for i in self.owner[a:b]}
        if not items:
            return []
        own = word_shingles(text)
        shared = [(i, len(own & self.shingles[i]), len(self.shingles[i])) for i in sorted(items)]
        return [x for x in shared if x[1] >= CONTAINMENT * x[2] - 1e-9]


def _found(docs: DataFrame, items: DataFrame, id_col: str, text_col: str, item_col: str, item_text_col: str) -> DataFrame:
    """``id``, ``mark``, ``item``, ``containment``, ``shared`` and ``shingles`` of each document and item it contains."""
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).alias("id"), text_mark(text_col).alias("mark"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).filter("text is not null").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // BLOCK_BYTES
    kinds = [table.schema[name].dataType.simpleString() for table, name in ((docs, "id"), (items, "item"))]
    schema = "id {}, mark bigint, item {}, containment double, shared bigint, shingles bigint".format(*kinds)
    results = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        ids, sent = [r["item"] for r in rows], spark.sparkContext.broadcast([r["text"] for r in rows])

        def search(batches: Iterator[pd.DataFrame], ids=ids, sent=sent) -> Iterator[pd.DataFrame]:
            index = ItemIndex(sent.value)
            for batch in batches:
                texts = zip(batch["id"], batch["mark"], batch["text"], strict=True)
                rows = [(doc, mark, ids[i], n / of, n, of) for doc, mark, text in texts for i, n, of in index.found(text)]
                yield pd.DataFrame(rows, columns=["id", "mark", "item", "containment", "shared", "shingles"])

        found = docs.mapInPandas(search, schema)
        found = found if blocks == 1 else staged(found, "contaminated")
        results = found if results is None else results.union(found)
    return results


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and item it contains: both ids, ``containment``, ``shared`` and ``shingles``.

    An item of fewer than five words, or without text, is never found: it would
    match everywhere. Repeated item rows count once; rows that repeat a document
    repeat its results. Documents may lack an id or text.
    """
    found = _found(docs, items, id_col, text_col, item_col, item_text_col)
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "containment", "shared", "shingles")


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that contain no test item, columns as they are; each row is judged by its own text."""
    found = staged(_found(docs, items, id_col, text_col, "item_id", "text").select("id", "mark").distinct(), "contaminated")
    return without_rows(docs, found, id_col, text_col)
