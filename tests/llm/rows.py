"""Small made-up documents for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, copy string"


def prose(seed: int, words: int) -> str:
    """Words drawn at random, with a full stop or line break now and then."""
    pick = random.Random(seed)
    ends = [" "] * 12 + [". ", "\n"]
    return "".join("".join(pick.choices("abcdefghijklmnopqrst", k=pick.randint(2, 8))) + pick.choice(ends) for _ in range(words)).strip()


def edited(text: str, every: int) -> str:
    """The text with one word in ``every`` replaced."""
    return " ".join("changed" if i % every == every // 2 else w for i, w in enumerate(text.split(" ")))


def table(spark, texts: dict[int | None, str | None] | list, source="web"):
    """Documents with a column, ``copy``, whose name operators also use inside."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "en", source, None) for i, t in rows], SCHEMA)
