"""How the sources of a corpus differ in their choice of words.

Each language keeps the terms found in enough of its documents. These stand in
sorted order in minimal acyclic transducers, each holding one range of terms.
The texts are then read again: their words, summed per source, run through the
transducer of their range, which drops unknown words and turns the others into
positions in the vocabulary. Shares, differences and ranks are whole numbers, so
results are exact and ties fall back on the order of the terms.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratedesk.llm.ordering import running_totals
from ratedesk.llm.transducer import build_transducer, positions
from ratedesk.session import ship_package, staged

#: A term is a run of ASCII letters and characters beyond ASCII, with A-Z in lower case.
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Documents of a language in which a term must occur, and terms listed per source.
TERM_DOCUMENTS, TOP_TERMS = 3, 200
#: Shares are counted in parts of this number.
UNIT = 1_000_000_000
#: Terms in the range of one transducer; the first term of every range is sent to all tasks.
RANGE_TERMS = 16_384
#: Cells of the table of terms and sources that are compared at once.
CELLS = 1 << 18


def _document_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            docs = Counter()
            for text in texts:
                docs.update(set(TERM.findall(text.lower())))
            yield pd.DataFrame({"lang": lang, "term": list(docs), "docs": list(docs.values())})


def kept_terms(texts: DataFrame, least: int = TERM_DOCUMENTS) -> DataFrame:
    """The vocabulary: ``lang``, ``term``, ``ordinal`` from 0 in the order of bytes, and its ``range``."""
    counted = texts.select("lang", "text").mapInPandas(_document_terms, "lang string, term binary, docs bigint")
    kept = counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= least)
    placed = running_totals(staged(kept, "kept-terms"), [F.col("term")], "docs", ["lang"])
    return staged(placed.select("lang", "term", F.col("before_rows").alias("ordinal"), F.expr(f"before_rows div {RANGE_TERMS}").alias("range")), "vocabulary")


def _recounted(terms: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
    """Counts by ordinal of one range of terms."""
    if terms.empty or words.empty:
        return pd.DataFrame({"lang": [], "source": [], "range": [], "ordinal": [], "n": []})
    terms = terms.sort_values("ordinal")
    at = positions(build_transducer(terms["term"]), words["term"].tolist())
    found = words[at >= 0]
    return found[["lang", "source", "range"]].assign(ordinal=at[at >= 0] + terms["ordinal"].iloc[0], n=found["n"])


def source_counts(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Occurrences of each kept term per source: ``lang``, ``source``, ``range``, ``ordinal``, ``n`` above 0."""
    firsts: dict[str, list[bytes]] = {}
    for lang, _, term in sorted(vocabulary.filter(f"ordinal % {RANGE_TERMS} = 0").select("lang", "range", "term").collect()):
        firsts.setdefault(lang, []).append(bytes(term))
    sent = texts.sparkSession.sparkContext.broadcast(firsts)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (lang, source), some in batch.groupby(["lang", "source"])["text"]:
                if starts := sent.value.get(lang):
                    words = Counter()
                    for text in some:
                        words.update(TERM.findall(text.lower()))
                    ranges = [max(bisect_right(starts, w) - 1, 0) for w in words]
                    yield pd.DataFrame({"lang": lang, "source": source, "range": ranges, "term": list(words), "n": list(words.values())})

    words = texts.mapInPandas(counted, "lang string, source string, range bigint, term binary, n bigint")
    words = words.groupBy("lang", "source", "range", "term").agg(F.sum("n").alias("n"))
    both = vocabulary.groupBy("lang", "range").cogroup(words.groupBy("lang", "range"))
    return staged(both.applyInPandas(_recounted, "lang string, source string, range bigint, ordinal bigint, n bigint"), "source-counts")


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + UNIT * (counts + 1) // totals``, by long division so that no step exceeds 64 bits."""
    rest = np.broadcast_to(counts + 1, np.broadcast_shapes(counts.shape, totals.shape))
    whole, rest = np.divmod(rest, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + digits
    return whole + 1


def _compared(rows: pd.DataFrame) -> pd.DataFrame:
    """Partial results of one range of terms.

    ``rows`` holds every source of the language once with a null ordinal, and
    the counts above 0. Returns each pair of sources with its sum over the
    range, and the best terms of each source within the range.
    """
    empty = rows["ordinal"].isna()
    sources, lang = rows[empty].sort_values("source"), rows["lang"].iloc[0]
    names = sources["source"].to_numpy()
    totals = (sources["total"] + sources["terms"]).to_numpy(np.int64)
    all_total = int(sources["lang_total"].iloc[0] + sources["terms"].iloc[0])
    cells = rows[~empty].sort_values("ordinal")
    ordinals, row = np.unique(cells["ordinal"].to_numpy(np.int64), return_inverse=True)
    column, n = np.searchsorted(names, cells["source"].to_numpy()), cells["n"].to_numpy(np.int64)
    sums = np.zeros((len(names), len(names)), np.int64)
    best = []
    step = max(1, CELLS // len(names))
    for start in range(0, len(ordinals), step):
        some = slice(*np.searchsorted(row, [start, start + step]))
        counts = np.zeros((min(step, len(ordinals) - start), len(names)), np.int64)
        counts[row[some] - start, column[some]] = n[some]
        p = shares(counts, totals)
        for s in range(len(names)):
            difference = p[:, s : s + 1] - p
            sums[s] += (difference * difference // p).sum(axis=0)
        q = shares(counts.sum(axis=1, keepdims=True), np.array([all_total]))
        values = (p - q) ** 2 // q
        term, source = np.nonzero((counts > 0) & (p > q))
        best.append(pd.DataFrame({"source": source, "value": values[term, source], "ordinal": ordinals[start + term]}))
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    pairs = pd.DataFrame({"lang": lang, "source": names[one], "other": names[other], "ordinal": None, "value": sums[one, other]})
    if not best:
        return pairs
    top = pd.concat(best).sort_values(["source", "value", "ordinal"], ascending=[True, False, True]).groupby("source").head(TOP_TERMS)
    return pd.concat([pairs, pd.DataFrame({"lang": lang, "source": names[top["source"]], "other": None, "ordinal": top["ordinal"].astype(object), "value": top["value"]})])


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """How each source differs from the others of its language, and by which terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. A
    source gives a term the share ``p``, counted in billionths with one
    occurrence added to every kept term. For part ``pair`` the item is another
    source of the language, and the value sums ``(p - q)**2 // q`` over all kept
    terms, ``q`` being the other source's share. For part ``term`` the item is one
    of the 200 terms that the source uses more than its language does, ``q``
    being the language's share. Null texts, languages and sources count as empty
    texts. A source without any kept term still takes part. Repeated rows count
    as often as they occur.
    """
    ship_package(docs.sparkSession)
    filled = lambda c, name: F.coalesce(F.col(c), F.lit("")).alias(name)
    texts = docs.select(filled(lang_col, "lang"), filled(source_col, "source"), filled(text_col, "text").cast("binary").alias("text"))
    vocabulary = kept_terms(texts)
    counts = source_counts(texts, vocabulary)

    sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = staged(groups.fillna(0, ["total", "terms"]), "groups")
    groups = groups.join(groups.groupBy("lang").agg(F.sum("total").alias("lang_total")), "lang")
    none, zero = F.lit(None).cast("long"), F.lit(0).cast("long")
    ranges = F.explode(F.sequence(zero, F.greatest(F.expr(f"(terms - 1) div {RANGE_TERMS}"), zero)))
    heads = groups.select("lang", "source", ranges.alias("range"), none.alias("ordinal"), none.alias("n"), "total", "terms", "lang_total")
    cells = counts.select("lang", "source", "range", "ordinal", "n", none.alias("total"), none.alias("terms"), none.alias("lang_total"))
    compared = heads.union(cells).groupBy("lang", "range").applyInPandas(_compared, "lang string, source string, other string, ordinal bigint, value bigint")
    compared = staged(compared, "compared")

    of_source = Window.partitionBy("lang", "source")
    pairs = compared.filter("ordinal is null").groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(of_source.orderBy(F.desc("value"), "item")).alias("rank"))
    best = compared.filter("ordinal is not null").withColumn("rank", F.row_number().over(of_source.orderBy(F.desc("value"), "ordinal"))).filter(F.col("rank") <= TOP_TERMS)
    terms = best.join(vocabulary.select("lang", "ordinal", F.col("term").cast("string").alias("item")), ["lang", "ordinal"])
    return pairs.union(terms.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))
