"""Near-duplicate documents by order-aware MinHash and banded alignment.

Each document becomes a sequence of five-word shingles, repeats labelled with
their occurrence number. For each of several hash orders the document keeps its
few smallest shingles in text order; two documents agree on such a tuple only if
they share those shingles in the same order, so the chance follows their edit
similarity. Documents that agree on a tuple form a bucket and are first compared with its
hub, the member that shares most buckets with others, by aligning the two
shingle sequences inside the band of shifts that the threshold allows. This
joins most groups of copies. Members of a bucket that are still in different
classes are then all compared with each other, in blocks.

Similarity is ``L / (a + b - L)``: ``a`` and ``b`` count the shingles of the two
documents and ``L`` those in their longest common subsequence. For copies edited
in place it equals the Jaccard similarity of their shingles.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratedesk.llm.hashing import mixed, occurrence_labelled, shingle_hashes, word_hashes
from ratedesk.llm.rows import joined_rows, text_mark, without_rows
from ratedesk.operators.components import component_roots
from ratedesk.session import ship_package, staged

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two documents at similarity 0.8 agree on a tuple of 4 shingles with a chance of about 0.8**4,
#: so 20 tuples miss such a pair about once in 40,000 pairs.
TUPLES, TUPLE_SHINGLES = 20, 4
#: Shingles and documents in a block that one task compares with another block, and columns counted at once.
BLOCK_SHINGLES, BLOCK_DOCUMENTS, COLUMNS = 100_000, 2000, 4096


def labelled_shingles(text: str | None, k: int = SHINGLE_WORDS) -> np.ndarray:
    return occurrence_labelled(shingle_hashes(word_hashes(text), k))


def order_sketch(shingles: np.ndarray, tuples: int = TUPLES, size: int = TUPLE_SHINGLES) -> list[int]:
    """One hash for each tuple of smallest shingles in text order."""
    size = min(size, len(shingles))
    orders = mixed(np.arange(1, tuples + 1, dtype=np.uint64))
    at_once = max(1, 4_000_000 // len(shingles))  # bounds the memory for long texts
    keys = []
    for some in np.split(orders, range(at_once, tuples, at_once)):
        ranks = (shingles ^ some[:, None]) * (some[:, None] | np.uint64(1))
        last = np.partition(ranks, size - 1, axis=1)[:, size - 1 : size]
        picked = shingles[np.nonzero(ranks <= last)[1]].reshape(len(some), size)
        key = some
        for column in picked.T:
            key = mixed(key + column)
        keys += key.view(np.int64).tolist()
    return keys


def aligned_similarity(a: np.ndarray, b: np.ndarray, at_least: float = SIMILARITY) -> float:
    """Similarity of two labelled shingle sequences, 0 where it cannot reach ``at_least``."""
    total = len(a) + len(b)
    band = int(total * (1 - at_least) / (1 + at_least) + 1e-9)
    if not len(a) or not len(b) or abs(len(a) - len(b)) > band:
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= band
    path = j[near][np.argsort(i[near])]
    if len(path) > 1 and (np.diff(path) < 0).any():
        tails: list[int] = []
        for x in path.tolist():
            at = bisect_left(tails, x)
            tails[at : at + 1] = [x]
        common = len(tails)
    else:
        common = len(path)
    similarity = common / (total - common)
    return similarity if similarity >= at_least else 0.0


def text_digest(words: np.ndarray) -> bytes | None:
    """What texts with the same words in the same order have in common."""
    return blake2b(words.tobytes(), digest_size=16).digest() if len(words) else None


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            words = word_hashes(text)
            shingles = occurrence_labelled(shingle_hashes(words, SHINGLE_WORDS))
            rows.append((text_digest(words), len(shingles), order_sketch(shingles) if len(shingles) else []))
        found = dict(zip(("copy", "size", "keys"), zip(*rows, strict=True), strict=True)) if rows else {"copy": [], "size": [], "keys": []}
        yield pd.DataFrame({"id": batch["id"], "mark": batch["mark"], **found})


def _worded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts as 32-bit word hashes, half the size of the text."""
    for batch in batches:
        texts = [word_hashes(text) for text in batch["text"]]
        yield pd.DataFrame({"copy": [text_digest(t) for t in texts], "words": [t.astype(np.uint32).tobytes() for t in texts]})


def _shingled(words: bytes) -> np.ndarray:
    return occurrence_labelled(shingle_hashes(np.frombuffer(words, np.uint32).astype(np.uint64), SHINGLE_WORDS))


def _aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        both = zip(batch["hub_words"], batch["words"], strict=True)
        same = [aligned_similarity(_shingled(a), _shingled(b)) > 0 for a, b in both]
        yield batch.loc[same, ["copy", "hub"]]


def common_counts(texts: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many labelled shingles each text of ``left`` has in common with each of ``right``."""
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    _, column, n = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    number = np.cumsum(n > 1) - 1
    shared = n[column] > 1
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    width = min(COLUMNS, int(number[-1]) + 1)
    for start in range(0, int(number[-1]) + 1, COLUMNS):
        some = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        has = np.zeros((len(texts), width), np.float32)
        has[owner[some], column[some] - start] = 1
        common += has[left] @ has[right].T
    return common


def _block_links(block: pd.DataFrame) -> pd.DataFrame:
    """Links between the classes of one block, or of two blocks, that hold a similar pair."""
    texts = [_shingled(words) for words in block["words"]]
    sizes, copies = np.array([len(t) for t in texts]), block["copy"].to_numpy()
    classes = np.unique(block["root"].to_numpy(), return_inverse=True)[1]
    of_first = (block["block"] == block["block"].min()).to_numpy()
    left = np.flatnonzero(of_first)
    right = left if of_first.all() else np.flatnonzero(~of_first)
    common = common_counts(texts, left, right)
    # The common subsequence is no longer than the common set, so no similar pair is passed over.
    similar = common / (sizes[left][:, None] + sizes[right] - common) >= SIMILARITY - 1e-6
    links = []
    for a, b in zip(*np.nonzero(similar & (classes[left][:, None] != classes[right])), strict=True):
        a, b = left[a], right[b]
        if classes[a] != classes[b] and aligned_similarity(texts[a], texts[b]) > 0:
            links.append((copies[a], copies[b]))
            classes[classes == classes[b]] = classes[a]
    return pd.DataFrame(links, columns=["copy", "hub"])


def _buckets(texts: DataFrame) -> DataFrame:
    """``(key, copy, size, shared)`` for each tuple that several texts have.

    ``shared`` counts the members of all buckets of the text.
    """
    members = texts.select("copy", "size", F.explode("keys").alias("key"))
    several = members.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    buckets = staged(members.join(several, "key"), "buckets")
    return buckets.drop("n").join(buckets.groupBy("copy").agg(F.sum("n").alias("shared")), "copy")


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    both = pairs.join(texts, "copy").join(texts.toDF("hub", "hub_words"), "hub").select("copy", "hub", "words", "hub_words")
    return both.mapInPandas(_aligned, "copy binary, hub binary")


def _remaining(members: DataFrame, roots: DataFrame, texts: DataFrame) -> DataFrame:
    """``(copy, hub)``: similar pairs that join different classes of one bucket.

    The members of the largest class of a bucket need no comparison with each
    other. They and the others are dealt out to blocks, and every block of
    others meets every block. Buckets with the same members count once.
    """
    weight = F.greatest("size", F.lit(-(-BLOCK_SHINGLES // BLOCK_DOCUMENTS))).alias("size")
    members = members.select("key", "copy", weight).join(roots.toDF("copy", "root"), "copy", "left").withColumn("root", F.coalesce("root", "copy"))
    mark = F.xxhash64("copy")
    classes = members.groupBy("key", "root").agg(F.sum("size").alias("size"), F.bit_xor(mark).alias("x"), F.sum(mark % (1 << 31)).alias("s"))
    several = classes.groupBy("key").agg(
        F.max_by("root", F.struct("size", "root")).alias("main"),
        F.max("size").alias("main_size"),
        F.sum("size").alias("all_size"),
        F.count("*").alias("n"),
        F.bit_xor("x").alias("x"),
        F.sum("s").alias("s"),
    )
    several = several.filter("n > 1").dropDuplicates(["all_size", "n", "x", "s"])
    blocks = lambda size: F.ceil(size / BLOCK_SHINGLES).cast("int")
    one = F.col("all_size") <= BLOCK_SHINGLES
    mains = F.when(one, 0).otherwise(blocks(F.col("main_size")))
    others = F.when(one, 1).otherwise(blocks(F.col("all_size") - F.col("main_size")))
    several = staged(several.select("key", "main", mains.alias("mains"), others.alias("others")), "open-buckets")
    in_main = (F.col("root") == F.col("main")) & (F.col("mains") > 0)
    block = F.when(in_main, F.col("others") + F.expr("pmod(xxhash64(copy), greatest(mains, 1))")).otherwise(F.expr("pmod(xxhash64(copy), others)"))
    dealt = members.join(several, "key").withColumn("block", block.cast("int"))
    met = F.explode(F.sequence(F.lit(0), F.col("others") - 1 + F.when(in_main, 0).otherwise(F.col("mains")))).alias("met")
    dealt = dealt.select("key", "copy", "root", "block", met)
    dealt = dealt.select("key", F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"), "copy", "root", "block")
    return dealt.join(texts, "copy").groupBy("key", "low", "high").applyInPandas(_block_links, "copy binary, hub binary")


def _classes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per document: ``id``, ``mark``, ``copy_id``, ``class_id``, and ``root``, null for a document like no other."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), text_mark(text_col).alias("mark"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    sketches = staged(docs.mapInPandas(_sketches, f"id {kind}, mark bigint, copy binary, size int, keys array<bigint>"), "sketches")

    copies = sketches.filter("copy is not null").groupBy("copy").agg(
        F.min("id").alias("copy_id"), F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("mark", "size", "keys")]
    )
    copies = staged(copies, "copies")
    buckets = staged(_buckets(copies), "shared-buckets")
    candidates = copies.join(buckets.select("copy").distinct(), "copy", "left_semi").select("mark")
    texts = docs.select("mark", "text").join(candidates, "mark", "left_semi").mapInPandas(_worded, "copy binary, words binary")
    texts = staged(texts.dropDuplicates(["copy"]), "candidate-texts")

    # One comparison per text joins most classes; buckets that still hold several are compared whole.
    hubs = buckets.groupBy("key").agg(F.max(F.struct("shared", "copy", "size")).alias("hub"))
    sizes = F.least("size", "hub.size") / F.greatest("size", "hub.size")
    pairs = buckets.join(hubs, "key").filter((F.col("copy") != F.col("hub.copy")) & (sizes >= SIMILARITY))
    pairs = pairs.groupBy("copy").agg(F.max(F.struct("hub.shared", F.col("hub.copy").alias("copy"))).alias("hub"))
    roots = component_roots(_verified(pairs.select("copy", F.col("hub.copy").alias("hub")), texts), "copy", "hub")
    roots = component_roots(roots.toDF("copy", "hub").union(_remaining(buckets, roots, texts)), "copy", "hub")

    known = copies.select("copy", "copy_id", "n").join(roots.toDF("copy", "root"), "copy", "left").withColumn("root", F.coalesce("root", "copy"))
    classes = known.groupBy("root").agg(F.min("copy_id").alias("class_id"), F.sum("n").alias("n")).filter("n > 1")
    several = known.drop("n").join(classes, "root").select("copy", "copy_id", "class_id", "root")
    return sketches.join(several, "copy", "left").select("id", "mark", F.coalesce("copy_id", "id").alias("copy_id"), F.coalesce("class_id", "id").alias("class_id"), "root")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``copy_id`` and ``class_id``.

    ``copy_id`` is the smallest id among documents with the same words in the
    same order. ``class_id`` is the smallest id among documents linked by a
    chain of pairs of similarity 0.8 or more. A null or wordless text is in a
    class of its own, and a text under five words matches equal texts only. Rows
    without an id, or repeating one, are documents like any other.
    """
    return _classes(docs, id_col, text_col).select(F.col("id").alias(id_col), "copy_id", "class_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each near-duplicate class, the one with the smallest id.

    Columns stay as they are. Rows without an id take part and go if the class
    has a row with one. Of rows equal in id and text one is kept.
    """
    grouped = staged(_classes(docs, id_col, text_col).filter("root is not null").select("root", "id", "mark"), "duplicates")
    first = F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", "mark")).alias("kept")
    kept = grouped.groupBy("root").agg(first).select("kept.id", "kept.mark")
    others = without_rows(docs, grouped, id_col, text_col)
    firsts = joined_rows(docs, kept, "left_semi", id_col, text_col).dropDuplicates(["id", "mark"])
    return others.union(firsts.select("row.*"))
