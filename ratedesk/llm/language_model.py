"""Language-model scores by cross-entropy difference.

Two bigram models share one vocabulary and one smoothing rule: one is counted
over a target part of the corpus, the other over all of it, scaled to the same
number of tokens. A document's score is its mean loss per token under the target
model less that under the background model; low scores read like the target.

The n-gram tables are too large to send to every task, so tasks exchange packed
arrays. Blocks of documents send their distinct n-gram hashes, sorted and with
counts, to the tasks that own each hash range; these add them up and send every
block the totals of just its own n-grams. A frequent n-gram travels once per block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratedesk.llm.hashing import mixed, shingle_hashes, word_hashes
from ratedesk.session import ship_package, staged

#: Characters of text in a block of documents, and blocks for each range of hashes.
BLOCK_CHARS, BLOCKS_PER_RANGE = 4_000_000, 4
#: Weight of the word's overall frequency against its counts after the previous word.
SMOOTHING = 2.0

_START, _END = np.uint64(1), np.uint64(2)


def pack(values: np.ndarray) -> bytes:
    """Unsigned 64-bit values as bytes, byte by byte of all values, which compresses well."""
    return np.ascontiguousarray(values, np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's tokens, start and end marks included, and of its bigrams."""
    tokens = np.concatenate([[_START], word_hashes(text), [_END]])
    return mixed(tokens, 11) | np.uint64(1), shingle_hashes(tokens, 2) & ~np.uint64(1)


def _counted(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of the lists, and how often each occurs."""
    values = np.sort(np.concatenate([np.empty(0, np.uint64), *lists]))
    starts = np.flatnonzero(np.diff(values, prepend=~values[:1]))
    return values[starts], np.diff(starts, append=len(values))


def _losses(own: np.ndarray, n: int, counts: np.ndarray, total: float, words: int, scale: float) -> float:
    """Mean loss per token of a document of ``n`` bigrams, its own occurrences ``own`` taken out."""
    left = np.maximum(counts - own, 0) * scale
    tokens, pairs = left[: n + 1], left[n + 1 :]
    overall = (tokens[1:] + 1) / (total * scale + words + 1)
    return float(-np.log((pairs + SMOOTHING * overall) / (tokens[:-1] + SMOOTHING)).mean())


def cross_entropy_difference(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``tokens``, ``target_loss``, ``background_loss`` and ``score``.

    The first column of ``target`` lists the ids of the target corpus. Each
    document is scored by counts that leave out its own, so a target document
    gains nothing from having been counted. A text without words has null
    losses and score, as have all texts if no target document has words. Rows
    without an id, or repeating one, are documents like any other.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    range_bits = max(1, int(blocks // BLOCKS_PER_RANGE)).bit_length()
    # Both tables are dealt out by a hash of the id, so that texts move once, without a join.
    mark = F.xxhash64(F.col("id").cast(kind))
    docs = docs.withColumn("mark", mark).withColumn("block", F.pmod("mark", F.lit(blocks)))
    marks = target.select(F.col(target.columns[0]).alias("id")).filter("id is not null").select(mark.alias("mark")).distinct()
    marks = marks.groupBy(F.pmod("mark", F.lit(blocks)).alias("block")).agg(F.collect_list("mark").alias("marks"))

    def in_target(block: pd.DataFrame, marks: pd.Series) -> np.ndarray:
        return np.isin(block["mark"], np.concatenate([np.empty(0, np.int64), *marks.dropna()]))

    def send(block: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        if not len(block):
            return pd.DataFrame({c: pd.Series([], dtype=object) for c in ("hashes", "keys", "target", "every", "block")})
        grams = [np.concatenate(ngrams(t)) for t in block["text"]]
        keys, every = _counted(grams)
        own, counts = _counted([g for g, chosen in zip(grams, in_target(block, marks["marks"]), strict=True) if chosen])
        target = np.zeros(len(keys), np.int64)
        target[np.searchsorted(keys, own)] = counts
        cuts = np.searchsorted(keys, np.arange(1, 1 << range_bits, dtype=np.uint64) << np.uint64(64 - range_bits))
        parts = [np.split(x, cuts) for x in (keys, target, every)]
        rows = [(r, pack(np.diff(k, prepend=np.uint64(0))), pack(t), pack(e)) for r, (k, t, e) in enumerate(zip(*parts, strict=True)) if len(k)]
        return pd.DataFrame(rows, columns=["hashes", "keys", "target", "every"]).assign(block=block["block"].iloc[0])

    def add_up(sent: pd.DataFrame) -> pd.DataFrame:
        lists = [np.cumsum(unpack(k), dtype=np.uint64) for k in sent["keys"]]
        keys, _ = _counted(lists)
        places = [np.searchsorted(keys, x) for x in lists]
        word = (keys & np.uint64(1)).astype(bool)
        back, sums = [], []
        for column in ("target", "every"):
            total = np.zeros(len(keys), np.uint64)
            for place, counts in zip(places, sent[column], strict=True):
                total[place] += unpack(counts)
            back.append([pack(total[place]) for place in places])
            sums.append(total)
        facts = np.zeros((len(sent), 3))
        facts[0] = word.sum(), sums[0][word].sum(), sums[1][word].sum()
        return pd.DataFrame({"block": sent["block"], "hashes": sent["hashes"], "target": back[0], "every": back[1], "words": facts[:, 0], "target_tokens": facts[:, 1], "tokens": facts[:, 2]})

    sent = docs.groupBy("block").cogroup(marks.groupBy("block")).applyInPandas(send, "hashes int, keys binary, target binary, every binary, block bigint")
    totals = sent.groupBy("hashes").applyInPandas(add_up, "block bigint, hashes int, target binary, every binary, words double, target_tokens double, tokens double")
    totals = staged(totals, "ngram-totals")
    words, target_tokens, tokens = (x or 0.0 for x in totals.agg(F.sum("words"), F.sum("target_tokens"), F.sum("tokens")).first())

    def score(block: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        if not len(block):
            return pd.DataFrame({c: pd.Series([], dtype=object) for c in ("id", "tokens", "target_loss", "background_loss", "score")})
        chosen = in_target(block, totals["marks"])
        totals = totals[totals["marks"].isna()].sort_values("hashes")
        grams = [np.concatenate(ngrams(t)) for t in block["text"]]
        keys, _ = _counted(grams)
        target, every = (np.concatenate([unpack(x) for x in totals[c]]).astype(float) for c in ("target", "every"))
        rows = []
        for own, counted in zip(grams, chosen, strict=True):
            n = len(own) // 2
            if n == 1 or not target_tokens:
                rows.append((n - 1, None, None, None))
                continue
            mine = np.searchsorted(keys, own)
            _, which, often = np.unique(mine, return_inverse=True, return_counts=True)
            own = often[which]
            a = _losses(own * counted, n, target[mine], target_tokens, words, 1.0)
            b = _losses(own, n, every[mine], tokens, words, target_tokens / tokens)
            rows.append((n, a, b, a - b))
        return pd.concat([block[["id"]].reset_index(drop=True), pd.DataFrame(rows, columns=["tokens", "target_loss", "background_loss", "score"])], axis=1)

    totals = totals.select("block", "hashes", "target", "every").unionByName(marks, allowMissingColumns=True)
    pairs = docs.groupBy("block").cogroup(totals.groupBy("block"))
    scored = pairs.applyInPandas(score, f"id {kind}, tokens bigint, target_loss double, background_loss double, score double")
    return scored.withColumnRenamed("id", id_col)
