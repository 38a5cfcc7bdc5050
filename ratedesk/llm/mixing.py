"""A training mix that brings every source to its target share of words.

Each source first repeats whole, as often as its target allows; the rest of the
target is a weighted random sample without replacement: every document draws an
exponential key divided by its quality weight, and the smallest keys are taken
until their sizes fill the rest. Keys come from a hash of the id, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratedesk.llm.ordering import running_totals
from ratedesk.llm.rows import joined_rows, text_mark
from ratedesk.session import staged

#: Words of the mix over words of the corpus; most repeats of one source; source weights by rank, cycled.
TOTAL_SHARE, MOST_EPOCHS = 1.5, 2.0
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``(source, source_size, target)`` from the rows' ``source`` and ``size``.

    Sources take their weights in code-point order, null last, and share the
    total by weight. A source stops at its largest number of repeats; the excess
    is shared again by weight until no source is above.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = running_totals(sources, [F.col("source").asc_nulls_last()], "source_size")
    weight = F.get(F.array(*[F.lit(w) for w in SOURCE_WEIGHTS]), (F.col("before_rows") % len(SOURCE_WEIGHTS)).cast("int"))
    most = F.col("source_size") * MOST_EPOCHS
    ranked = staged(ranked.select("source", "source_size", weight.alias("weight"), most.alias("most")), "sources")
    budget = (ranked.agg(F.sum("source_size")).first()[0] or 0) * TOTAL_SHARE
    share, full = 0.0, -1
    while True:
        above = F.col("most") <= F.col("weight") * share
        open_weight, closed, n = ranked.agg(F.sum(F.when(~above, F.col("weight"))), F.sum(F.when(above, F.col("most"))), F.count_if(above)).first()
        if n == full or not open_weight:
            break
        share, full = (budget - (closed or 0.0)) / open_weight, n
    return ranked.select("source", "source_size", F.least("most", F.col("weight") * share).alias("target"))


def _mix(docs: DataFrame, id_col: str, text_col: str, source_col: str, quality: DataFrame | None) -> DataFrame:
    """What ``mix_sources`` returns, with ``id`` and ``mark`` of each row."""
    rows = docs.select(F.col(id_col).alias("id"), text_mark(text_col).alias("mark"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    if quality is None:
        rows = rows.withColumn("weight", F.lit(1.0))
    else:
        weights = quality.groupBy(F.col(quality.columns[0]).alias("id")).agg(F.max("weight").alias("weight"))
        rows = rows.join(weights, "id", "left").withColumn("weight", F.coalesce("weight", F.lit(1.0)))
    uniform = (F.pmod(F.xxhash64(F.lit("mix"), "id"), F.lit(1 << 52)) + 1) / float((1 << 52) + 1)
    sizes = staged(rows.select("id", "mark", "source", "size", (-F.log(uniform) / F.col("weight")).alias("key")), "sizes")
    targets = staged(source_targets(sizes), "targets")
    placed = running_totals(sizes, [F.col("key"), F.col("id"), F.col("mark")], "size", ["source"])
    mixed = placed.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    rest = F.col("target") - epochs * F.col("source_size")
    repeats = (epochs + F.when((F.col("before_total") + F.col("size") / 2 <= rest) & (rest > 0), 1).otherwise(0)).cast("int")
    return mixed.select("id", "mark", "size", "source", "source_size", "target", repeats.alias("repeats"), (repeats * F.col("size")).alias("taken"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", quality: DataFrame | None = None) -> DataFrame:
    """One row per document: id, ``size``, ``source``, ``source_size``, ``target``, ``repeats``, ``taken``.

    ``repeats`` is how often the mix holds the document, ``taken`` the words that
    makes. The document that crosses a target is taken if most of it fits.
    ``quality`` may give a positive ``weight`` per id; others weigh 1. Documents
    without words take part with size 0. Rows without an id, or repeating one,
    are documents like any other.
    """
    return _mix(docs, id_col, text_col, source_col, quality).drop("mark").withColumnRenamed("id", id_col)


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", quality: DataFrame | None = None) -> DataFrame:
    """The mix itself: every document as many times as the mix holds it, columns as they are.

    Rows equal in id and text are each taken as often as the luckiest of them.
    """
    mix = _mix(docs, id_col, text_col, source_col, quality)
    repeats = mix.groupBy("id", "mark").agg(F.max("repeats").alias("repeats")).filter("repeats > 0")
    joined = joined_rows(docs, repeats, "inner", id_col, text_col)
    return joined.select("row", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("row.*")
