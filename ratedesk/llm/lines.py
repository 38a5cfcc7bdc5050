"""Removal of runs of lines that repeat anywhere in a corpus.

A hash rolls over the line hashes of every document, two lines at a time. Where
its value also occurs elsewhere, the two lines are part of a shared run. Such runs
are cut into chunks by their own lines, so the cuts do not shift with the text
around: before and after each value at which a shared run starts or ends anywhere,
and at about every sixteenth value. Chunks are then compared byte for byte.
Everything runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratedesk.llm.rows import text_mark
from ratedesk.session import staged

#: One in so many hash values cuts a run.
CHUNK_LINES = 16


def rolling_hashes(docs: DataFrame) -> DataFrame:
    """``(id, mark, at, pair, alike)`` for each two successive ``lines`` that are not both blank.

    ``pair`` is the rolling hash, ``alike`` says that the lines are equal.
    """
    hashed = docs.select("id", "mark", F.transform("lines", lambda x: F.when(F.trim(x) != "", F.xxhash64(x))).alias("hashes"))
    known = lambda x: F.coalesce(x, F.lit(0).cast("long"))
    turned = lambda x: F.shiftleft(known(x), 1).bitwiseOR(F.shiftrightunsigned(known(x), 63))
    rolled = lambda a, b: F.when(a.isNotNull() | b.isNotNull(), F.struct(turned(a).bitwiseXOR(known(b)).alias("pair"), a.eqNullSafe(b).alias("alike")))
    following = F.size("hashes") - 1
    pairs = F.zip_with(F.slice("hashes", 1, following), F.slice("hashes", 2, following), rolled)
    return hashed.select("id", "mark", F.posexplode(pairs).alias("at", "two")).filter("two is not null").select("id", "mark", "at", "two.*")


def _beside(column: str | Column, step: int) -> Column:
    """Value of the pair one line before (-1) or after (1) in the same run, else null."""
    lines = Window.partitionBy("id", "mark").orderBy("at")
    return F.when(F.lead("at", step).over(lines) == F.col("at") + step, F.lead(column, step).over(lines))


def shared_chunks(docs: DataFrame) -> DataFrame:
    """``(id, mark, start, n, held, alike)``: the chunks of all runs of lines that also stand elsewhere.

    ``held`` chunks have lines of the first occurrence of some pair, so they stay.
    """
    pairs = rolling_hashes(docs)
    place = F.struct("id", "mark", "at")
    firsts = pairs.groupBy("pair").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    # In a run of equal lines, the second pair shares a line with the first and is no copy of it.
    overlaps = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("mark") == F.col("first.mark")) & (F.col("at") == F.col("first.at") + 1)
    shared = pairs.join(firsts, "pair").filter(~overlaps).select("id", "mark", "at", "pair", "alike", (place == F.col("first")).alias("held"))
    ends = shared.withColumn("opens", _beside("pair", -1).isNull()).withColumn("closes", _beside("pair", 1).isNull())
    ends = staged(ends, "shared-lines")
    anywhere = ends.groupBy("pair").agg(F.max("opens").alias("opens_any"), F.max("closes").alias("closes_any"))
    known = ends.join(anywhere, "pair")

    no = F.lit(False)
    cut = F.coalesce(_beside("opens_any", 1), no) | F.coalesce(_beside("closes_any", -1), no) | (F.pmod("pair", F.lit(CHUNK_LINES)) == 0)
    line = lambda at, cut, held, alike: F.struct(at.alias("line"), cut.alias("cut"), held.alias("held"), alike.alias("alike"))
    upper = F.when(F.col("opens"), line(F.col("at"), F.lit(True), F.col("held"), F.col("alike")))
    lower = line(F.col("at") + 1, cut, F.col("held") | F.coalesce(_beside("held", 1), no), F.col("alike") | F.coalesce(_beside("alike", 1), no))
    lines = known.select("id", "mark", upper.alias("upper"), lower.alias("lower")).select("id", "mark", F.explode(F.array("upper", "lower")).alias("of"))
    lines = lines.filter("of is not null").select("id", "mark", "of.*")
    number = F.sum(F.col("cut").cast("int")).over(Window.partitionBy("id", "mark").orderBy("line"))
    chunks = lines.withColumn("chunk", number).groupBy("id", "mark", "chunk")
    return chunks.agg(F.min("line").alias("start"), F.count("*").cast("int").alias("n"), F.max("held").alias("held"), F.max("alike").alias("alike")).drop("chunk")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``text``, ``removed_chunks`` and ``removed_lines``.

    Runs of two or more lines that occur more than once in the corpus are cut
    into chunks, and a chunk goes if it stands whole, byte for byte, in an
    earlier place (smallest id, then hash of the text, then line). Any two
    successive lines that repeat stay together in their first place, even if one
    of them belongs to a chunk that stands elsewhere. ``removed_chunks`` counts
    the gaps this leaves. Blank runs and single lines that repeat between others
    stay. A null text gives an empty one. Rows without an id come first, and rows
    equal in id and text count as one document.
    """
    lines = F.split(F.coalesce(text_col, F.lit("")), "\n").alias("lines")
    cut = docs.select(F.col(id_col).alias("id"), text_mark(text_col).alias("mark"), lines)
    chunks = staged(shared_chunks(cut), "line-chunks")

    def joined(of_docs: DataFrame, how: str) -> DataFrame:
        # These tables grow with the corpus, so they are never broadcast; both joins share one exchange of the texts.
        of_docs = of_docs.withColumnsRenamed({"id": "_id", "mark": "_mark"}).hint("merge")
        return cut.join(of_docs, F.col("id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark")), how)

    # A line between equal ones has nothing but itself to compare; its pair decides.
    compared = chunks.filter("n > 1 or not alike").groupBy("id", "mark").agg(F.collect_set(F.struct("start", "n")).alias("chunks"))
    texts = joined(compared, "inner").select("id", "mark", "lines", F.explode("chunks").alias("chunk"))
    text = F.array_join(F.slice("lines", F.col("chunk.start") + 1, F.col("chunk.n")), "\n")
    stay = texts.groupBy(text.alias("bytes")).agg(F.min(F.struct("id", "mark", "chunk.start")).alias("first")).select("first.*")
    stay = stay.toDF("_id", "_mark", "_start")
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark")) & (F.col("start") == F.col("_start"))
    places = F.sequence("start", F.col("start") + F.col("n") - 1)
    removed = chunks.filter("not held").join(stay, same, "left_anti").groupBy("id", "mark").agg(F.array_distinct(F.flatten(F.collect_list(places))).alias("gone"))

    gone = F.coalesce("gone", F.expr("cast(array() as array<int>)"))
    left = joined(removed, "left").select("id", "lines", gone.alias("gone"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    return left.select(
        F.col("id").alias(id_col),
        F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n").alias("text"),
        F.size(F.array_except("gone", F.transform("gone", lambda i: i + 1))).cast("long").alias("removed_chunks"),
        F.size("gone").cast("long").alias("removed_lines"),
    )
