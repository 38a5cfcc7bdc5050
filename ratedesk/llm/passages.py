"""Passages that repeat across a corpus, found by content-defined chunking.

A gear rolling hash over the last characters decides where a text is cut, so
equal passages are cut at equal places whatever stands before them. Chunks with
equal digests are repeats. A document loses the runs of neighbouring repeated
chunks that are long enough to be a copied passage; the document with the
smallest id keeps its copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratedesk.llm.rows import text_mark
from ratedesk.session import ship_package, staged

#: A cut needs this many characters since the last one, then comes at one position in CUT_ONE_IN.
MIN_CHARS, CUT_ONE_IN = 16, 24
#: Words in the shortest run that is removed. The ends of a passage share chunks with the text around
#: it, so a repeated passage of 50 words leaves a run of about 35.
MIN_RUN_WORDS = 20


def chunk_ends(codes: np.ndarray) -> np.ndarray:
    """Where the chunks of a text end, given its code points."""
    if not len(codes):
        return np.empty(0, np.int64)
    gear = (codes + np.uint32(1)) * np.uint32(0x9E3779B1)
    gear = (gear ^ (gear >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    for width in (1, 2, 4, 8):  # after these, each value covers the last 16 characters
        gear[width:] = gear[width:] + (gear[:-width] << np.uint32(width))
    ends, last = [], 0
    for end in (np.flatnonzero((gear >> np.uint32(12)) % np.uint32(CUT_ONE_IN) == 0) + 1).tolist():
        if end - last >= MIN_CHARS:
            ends.append(last := end)
    if last < len(codes):
        ends.append(len(codes))
    return np.array(ends)


def text_chunks(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Ends of the chunks, and their 128-bit digests as two columns of longs."""
    data = (text or "").encode("utf-32-le", "surrogatepass")
    ends = chunk_ends(np.frombuffer(data, np.uint32))
    starts = [0, *ends[:-1].tolist()]
    digests = b"".join(blake2b(data[4 * a : 4 * b], digest_size=16).digest() for a, b in zip(starts, ends.tolist(), strict=False))
    return ends, np.frombuffer(digests, np.int64).reshape(-1, 2)


def _first_halves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"d1": np.concatenate([np.empty(0, np.int64), *(text_chunks(t)[1][:, 0] for t in batch["text"])])})


def _places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [text_chunks(t) for t in batch["text"]]
        lengths = [len(ends) for ends, _ in found]
        digests = np.concatenate([np.empty((0, 2), np.int64), *(d for _, d in found)])
        at = np.concatenate([np.empty(0, np.int64), *(np.arange(n) for n in lengths)])
        yield pd.DataFrame({**{c: batch[c].repeat(lengths).reset_index(drop=True) for c in ("id", "mark")}, "at": at, "d1": digests[:, 0], "d2": digests[:, 1]})


def repeated_runs(text: str, at: list[int], own: list[bool], min_words: int = MIN_RUN_WORDS) -> list[tuple[int, int]]:
    """Character spans to remove, given the repeated chunks and which of them this document owns."""
    ends, digests = text_chunks(text)
    gone, seen = np.zeros(len(ends) + 1, bool), set()
    for k, mine in sorted(zip(at, own, strict=True)):
        key = digests[k].tobytes()
        gone[k] = not mine or key in seen
        seen.add(key)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone]).astype(np.int8)))
    starts = np.concatenate([[0], ends])
    spans = [(int(starts[a]), int(starts[b])) for a, b in zip(edges[::2], edges[1::2], strict=True)]
    return [(a, b) for a, b in spans if len(text[a:b].split()) >= min_words]


def _cleaned(batches: Iterator[pd.DataFrame], min_words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, removed = [], []
        for text, repeats in zip(batch["text"], batch["repeats"], strict=True):
            text = text or ""
            spans = repeated_runs(text, [r["at"] for r in repeats], [r["own"] for r in repeats], min_words) if repeats is not None and len(repeats) else []
            keep = [0, *(x for span in spans for x in span), len(text)]
            texts.append("".join(text[a:b] for a, b in zip(keep[::2], keep[1::2], strict=True)))
            removed.append([{"start": a, "end": b} for a, b in spans])
        yield pd.DataFrame({"id": batch["id"], "text": texts, "removed": removed, "removed_chars": [sum(s["end"] - s["start"] for s in r) for r in removed]})


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """One row per document: id, ``text`` without repeated passages, ``removed`` spans, ``removed_chars``.

    Spans are code-point offsets into the original text, end exclusive. A
    passage that repeats within its owner stays once. Repeated runs of fewer than
    ``min_words`` words stay. A null text gives an empty one. Rows that share an id
    are judged by their own text; those equal in both count as one document. Rows
    without an id keep their whole text and are no one's source.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), text_mark(text_col).alias("mark"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    named = docs.filter("id is not null")
    # Half a digest nominates chunks cheaply; only nominated ones are dealt out with their places.
    counts = named.mapInPandas(_first_halves, "d1 bigint").groupBy("d1").agg(F.count("*").alias("n"))
    places = named.mapInPandas(_places, f"id {kind}, mark bigint, at int, d1 bigint, d2 bigint")
    places = places.join(counts.filter("n > 1").select("d1"), "d1", "left_semi")
    places = staged(places, "chunks")
    owners = places.groupBy("d1", "d2").agg(F.min(F.struct("id", "mark")).alias("owner"), F.count("*").alias("n")).filter("n > 1")
    repeats = places.join(owners, ["d1", "d2"]).groupBy("id", "mark").agg(F.collect_set(F.struct("at", (F.struct("id", "mark") == F.col("owner")).alias("own"))).alias("repeats"))
    spans = "array<struct<start: int, end: int>>"
    cleaned = docs.join(repeats, ["id", "mark"], "left").mapInPandas(lambda batches: _cleaned(batches, min_words), f"id {kind}, text string, removed {spans}, removed_chars bigint")
    return cleaned.withColumnRenamed("id", id_col)
