"""Pairs of names within a few typing errors, without comparing every pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters in a piece of a name.
PIECE = 2


def _rarest_pieces(names: DataFrame, seen: DataFrame, most: int) -> DataFrame:
    """``(folded, piece)``: the ``most + 1`` pieces of each name that ``seen`` counts least, or all and an empty one."""
    ends = F.lit("\x00" * (PIECE - 1))
    padded = F.concat(ends, "folded", ends)
    places = F.sequence(F.lit(1), F.length(padded) - (PIECE - 1))
    pieces = F.array_distinct(F.transform(places, lambda i: F.substring(padded, i, F.lit(PIECE))))
    counted = names.select("folded", F.explode(pieces).alias("piece")).join(seen, "piece", "left")
    ranked = counted.groupBy("folded").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "piece"))).alias("all"))
    few = F.concat(F.col("all.piece"), F.array(F.lit("")))
    chosen = F.when(F.size("all") > most, F.slice("all.piece", 1, most + 1)).otherwise(few)
    return ranked.select("folded", F.explode(chosen).alias("piece"))


def similar_names(names: DataFrame, known: DataFrame, edits: int) -> DataFrame:
    """``(folded, known, edits)``: pairs of a ``folded`` name and a known one at most ``edits`` edits apart.

    An edit inserts, deletes or replaces one character. It changes at most
    ``PIECE`` of the overlapping pieces of a name, so two names that are close
    share one of their rarest ``edits * PIECE + 1`` pieces, or both have no more
    pieces than that. Only names that meet on a piece are compared.
    """
    names, known = names.select("folded").distinct(), known.select("folded").distinct()
    every = _rarest_pieces(known, known.select(F.lit(None).cast("string").alias("piece"), F.lit(0).alias("n")).limit(0), 1 << 20)
    seen = every.filter("piece != ''").groupBy("piece").agg(F.count("*").alias("n"))
    left = _rarest_pieces(names, seen, edits * PIECE)
    right = _rarest_pieces(known, seen, edits * PIECE).withColumnRenamed("folded", "known")
    pairs = left.join(right, "piece").filter(F.abs(F.length("folded") - F.length("known")) <= edits).select("folded", "known").distinct()
    return pairs.withColumn("edits", F.levenshtein("folded", "known", edits)).filter("edits >= 0")
