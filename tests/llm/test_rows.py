"""Filtering stages judge each row by its own text, whatever its id and columns are called."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratedesk.llm.contamination import drop_contaminated
from ratedesk.llm.mixing import mixed_documents
from ratedesk.llm.near_duplicates import drop_near_duplicates
from ratedesk.llm.passages import drop_repeated_passages
from ratedesk.llm.sharding import with_shards
from ratedesk.llm.toxicity import drop_toxic
from tests.llm.rows import edited, prose

#: Names that the stages use inside.
SCHEMA = "doc_id bigint, text string, lang string, source string, _id int, id int, mark int, row int, _mark int"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", 1, 2, 3, 4, 5) for i, t in texts], SCHEMA)


def kept(df):
    return sorted((str(r["doc_id"]), r["text"]) for r in df.collect())


def test_different_texts_with_one_id_are_no_duplicates(spark):
    a, b = prose(1, 80), prose(2, 80)
    docs = table(spark, [(1, a), (1, b), (2, edited(a, 70)), (None, prose(3, 80)), (None, prose(4, 80))])
    out = drop_near_duplicates(docs)
    assert out.columns == docs.columns
    assert kept(out) == sorted([("1", a), ("1", b), ("None", prose(3, 80)), ("None", prose(4, 80))])


def test_only_the_row_with_the_test_item_goes(spark):
    item = prose(9, 30)
    docs = table(spark, [(1, f"{prose(1, 50)} {item}"), (1, prose(2, 50)), (None, item), (None, prose(3, 50)), (4, None)])
    out = drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id int, text string"))
    assert out.columns == docs.columns
    assert kept(out) == sorted([("1", prose(2, 50)), ("None", prose(3, 50)), ("4", None)], key=lambda r: (r[0], r[1] or ""))


def test_only_the_toxic_row_goes(spark):
    """The insults are made up for the test."""
    rude = lambda i: f"You stupid idiot, you are pathetic scum {i}!!! {prose(i, 20)}"
    texts = [(i, rude(i) if i % 2 else prose(i, 30)) for i in range(600)]
    odd = [(5000, rude(5000)), (5000, prose(5001, 30)), (None, rude(5002)), (None, prose(5003, 30))]
    labels = spark.range(600).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    out = drop_toxic(table(spark, texts + odd), labels)
    assert kept(out.filter("doc_id is null or doc_id = 5000")) == [("5000", prose(5001, 30)), ("None", prose(5003, 30))]


@pytest.mark.parametrize("stage", [mixed_documents, with_shards])
def test_internal_names_may_occur_as_columns(spark, stage):
    texts = [(i % 40, prose(i, 20)) for i in range(80)]
    out = stage(table(spark, texts))
    assert out.columns[:9] == table(spark, []).columns
    assert stage is mixed_documents or kept(out) == sorted((str(i), t) for i, t in texts)
    assert kept(out) == kept(stage(table(spark, texts[::-1])))


def test_passages_are_cut_from_the_row_that_repeats_them(spark):
    passage = " ".join(prose(7, 80).split())
    short, clean = f"{passage} end", prose(8, 30)
    docs = table(spark, [(1, passage), (5, clean), (5, f"{prose(9, 200)} {passage}"), (5, short)])
    out = {(r["doc_id"], len(r["text"]) + r["removed_chars"]): r["removed_chars"] for r in drop_repeated_passages(docs).collect()}
    assert out[1, len(passage)] == out[5, len(clean)] == 0
    assert sum(n > 0.6 * len(passage) for n in out.values()) == 2
    assert {r["removed_chars"] for r in drop_repeated_passages(docs, min_words=500).collect()} == {0}
