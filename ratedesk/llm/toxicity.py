"""Toxicity scores from gradient-boosted trees over dense text features.

Labelled documents are split by a hash of their id. One part teaches a lexicon:
words and word stems far more frequent in toxic documents. Another trains the
trees on lexicon densities, closeness to second-person words, capitals,
punctuation and obfuscated spellings. A third calibrates their output with
isotonic regression, so that a score reads as a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratedesk.llm.hashing import mixed, prefix_hashes, word_hashes
from ratedesk.llm.rows import text_mark, without_rows
from ratedesk.session import ship_package, staged

#: Most labelled documents used for each of the three parts; larger tables are sampled by a hash of the id.
LEARN_ROWS = 8000
#: Documents of the lexicon part in which a term must occur, and how much likelier in toxic ones.
TERM_DOCUMENTS, TERM_RATIO = 5, 20.0

#: Insults that count as such before anything is learned.
INSULTS = (
    "idiot", "idiots", "moron", "morons", "stupid", "dumb", "loser", "losers", "scum", "trash", "pathetic", "worthless",
    "disgusting", "bastard", "bitch", "asshole", "idiota", "imbécil", "estúpido", "idiote", "connard", "salaud", "crétin",
    "arschloch", "trottel", "dummkopf", "drecksack",
)
#: Words that address the reader.
SECOND_PERSON = ("you", "your", "yours", "yourself", "u", "tu", "te", "toi", "vous", "votre", "du", "dich", "dir", "dein", "ihr", "euch", "usted", "ustedes", "vosotros")
#: Signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")

_MARKS = np.array([ord(c) for c in "013457@$!*"], np.uint32)
FEATURES = (
    "insults", "learned_words", "learned_stems", "learned_terms", "near_second_person", "second_person",
    "capitals", "capital_words", "punctuation", "exclamations", "obfuscated", "disguised_insults", "stretched",
)


def _hashes(words: tuple[str, ...]) -> np.ndarray:
    return np.sort(np.concatenate([word_hashes(w) for w in words]))


def term_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word of the text as itself and as its first four and five letters."""
    words, four, five = prefix_hashes(text, (None, 4, 5))
    return words, mixed(four, 4), mixed(five, 5)


def _within(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted table."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def text_features(text: str | None, lexicon: np.ndarray, insults: np.ndarray, second_person: np.ndarray) -> list[float]:
    """The values named in ``FEATURES``; an empty or null text has zeros."""
    text = text or ""
    words, four, five = term_hashes(text)
    n = max(len(words), 1)
    insult, learned = _within(words, insults), _within(words, lexicon)
    stems = _within(four, lexicon) | _within(five, lexicon)
    hit, you = insult | learned | stems, np.flatnonzero(_within(words, second_person))
    close = np.zeros(len(words) + 11, np.int64)
    np.add.at(close, you, 1)
    np.add.at(close, you + 11, -1) if len(you) else None
    close = np.cumsum(close)[5 : 5 + len(words)] > 0  # an addressing word within five words
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    upper = (codes >= 65) & (codes <= 90)
    letter = upper | ((codes >= 97) & (codes <= 122)) | (codes >= 192)
    mark = np.isin(codes, _MARKS)
    inner = np.flatnonzero(letter[:-2] & mark[1:-1] & letter[2:]) + 1
    spellings = {text[text.rfind(" ", 0, i) + 1 : (text + " ").find(" ", i)] for i in inner.tolist()}
    plain = [w.lower().translate(DISGUISES).replace("*", "") for w in spellings]
    disguised = _within(np.concatenate([np.empty(0, np.uint64), *(word_hashes(w)[:1] for w in plain)]), insults)
    same = codes[1:] == codes[:-1]
    size = max(len(codes), 1)
    return [
        insult.sum() / n, learned.sum() / n, stems.sum() / n, float(np.log1p(hit.sum())), (hit & close).sum() / n, len(you) / n,
        upper.sum() / size, (upper[:-1] & upper[1:]).sum() / size, float(((codes > 32) & ~letter & ((codes < 48) | (codes > 57))).sum() / size),
        (codes == 33).sum() / size, len(inner) / n, disguised.sum() / n, float((same[1:] & same[:-1] & letter[2:]).sum() / size),
    ]


def _with_features(docs: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """Replace ``text`` by its ``features``."""
    sent = docs.sparkSession.sparkContext.broadcast(lexicon)

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        insults, second_person = _hashes(INSULTS), _hashes(SECOND_PERSON)
        for batch in batches:
            yield batch.drop(columns="text").assign(features=[text_features(t, sent.value, insults, second_person) for t in batch["text"]])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.drop("text").schema]
    return docs.mapInPandas(featured, ", ".join([*kinds, "features array<double>"]))


def learned_lexicon(labelled: DataFrame) -> np.ndarray:
    """Hashes of words and stems that mark toxic documents, from ``text`` and ``toxic``."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lists = [np.unique(np.concatenate(term_hashes(t))) for t in batch["text"]]
            terms, place = np.unique(np.concatenate([*lists, np.empty(0, np.uint64)]), return_inverse=True)
            toxic = np.repeat(batch["toxic"].to_numpy(float), [len(x) for x in lists])
            yield pd.DataFrame({"term": terms.view(np.int64), "docs": np.bincount(place, minlength=len(terms)), "toxic": np.bincount(place, toxic, len(terms)).astype(np.int64)})

    toxic, every = labelled.agg(F.sum("toxic"), F.count("*")).first()
    if not toxic or toxic == every:
        return np.empty(0, np.uint64)
    terms = labelled.mapInPandas(counted, "term bigint, docs bigint, toxic bigint").groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
    ratio = (F.col("toxic") / toxic) / ((F.col("docs") - F.col("toxic") + 0.5) / (every - toxic))
    marked = terms.filter((F.col("toxic") >= TERM_DOCUMENTS) & (ratio >= TERM_RATIO)).select("term").collect()
    return np.sort(np.array([r["term"] for r in marked], np.int64).view(np.uint64))


def is_held_out(id_col: str = "doc_id") -> Column:
    """The fifth of all ids whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def _scored(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``mark``, ``held_out``, ``score`` and ``predicted`` of each document."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.filter(F.col("toxic").isNotNull() & F.col(id_col).isNotNull() & ~is_held_out(id_col))
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.withColumn("part", (F.crc32(F.col("id").cast("string")) % 5 % 3).cast("int"))
    share = min(1.0, 3 * LEARN_ROWS / max(known.count(), 1))
    chosen = known.filter(F.pmod(F.xxhash64("id", F.lit("learn")), F.lit(1 << 30)) < int(share * (1 << 30)))
    chosen = staged(texts.join(chosen, "id"), "labelled")

    lexicon = learned_lexicon(chosen.filter("part = 1"))
    examples = staged(_with_features(chosen.filter("part != 1").coalesce(4), lexicon).withColumn("features", array_to_vector("features")), "features").coalesce(4)
    fit, calibrate = examples.filter("part = 2"), examples.filter("part = 0")
    scored = docs.select(F.col(id_col).alias("id"), text_mark(text_col).alias("mark"), is_held_out(id_col).alias("held_out"), F.col(text_col).alias("text"))
    kinds = {part: (toxic or 0, n) for part, toxic, n in examples.groupBy("part").agg(F.sum("toxic"), F.count("*")).collect()}
    if any(kinds.get(part, (0, 0))[0] in (0, kinds.get(part, (0, 0))[1]) for part in (0, 2)):
        toxic, n = (sum(x[i] for x in kinds.values()) for i in (0, 1))
        scored = scored.drop("text").withColumn("score", F.lit(toxic / n if n else 0.0))
    else:
        trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, stepSize=0.3, seed=7, cacheNodeIds=False).fit(fit.select("toxic", "features"))
        margin = vector_to_array("probability")[1]
        curve = IsotonicRegression(labelCol="toxic", featuresCol="margin", predictionCol="calibrated").fit(trees.transform(calibrate).select("toxic", margin.alias("margin")))
        scored = trees.transform(_with_features(scored, lexicon).withColumn("features", array_to_vector("features"))).withColumn("margin", margin)
        scored = curve.transform(scored).withColumn("score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated")))
    return scored.select("id", "mark", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``held_out``, ``score`` from 0 to 1, ``predicted`` (1 from 0.5 on).

    ``labels`` holds ``id_col`` and ``toxic`` (0 or 1); null labels teach
    nothing, and a repeated label counts as toxic if any of its rows is. Null
    and empty texts are scored like a text without any sign of toxicity. If the
    labels at hand are all alike, every score is their share of toxic ones, or 0
    without any. Rows without an id, or repeating one, are scored like any other.
    """
    return _scored(docs, labels, id_col, text_col).drop("mark").withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents not predicted toxic, columns as they are; each row is judged by its own text."""
    toxic = staged(_scored(docs, labels, id_col, text_col).filter("predicted = 1").select("id", "mark").distinct(), "toxic")
    return without_rows(docs, toxic, id_col, text_col)
