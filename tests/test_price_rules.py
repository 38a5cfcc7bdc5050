"""Price-cell rules, checked cell by cell against hand-derived tables and a
plain-Python statement of the same rules."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratedesk.functions import prices as P
from ratedesk.operators.prices import split_money

NBSP, TAB = " ", "\t"

# (cell, coded amount, coded currency, spec amount, spec currency)
CELLS = [
    ("100 USD", 100.0, "USD", 100.0, "USD"),
    (f"  12.5{NBSP} EUR{TAB}", 12.5, "EUR", 12.5, "EUR"),
    ("-5 USD", -5.0, "USD", -5.0, "USD"),
    ("0 USD", None, "USD", None, "USD"),
    ("0.00 USD", 0.0, "USD", None, "USD"),
    ("100", 100.0, None, 100.0, None),
    ("0", None, None, None, None),
    ("00", 0.0, None, None, None),
    ("72.5", None, "72.5", 72.5, None),
    ("-5", None, "-5", -5.0, None),
    ("USD", None, "USD", None, "USD"),
    (None, None, "nan", None, None),
    ("  ", None, "", None, None),
    ("see tariff note", None, None, None, None),
    ("1,200 USD", None, "USD", None, None),
    ("USD 100", None, "100", None, None),
    ("100 usd", 100.0, "usd", None, None),
    ("1e3 USD", 1000.0, "USD", None, None),
    ("-0", None, "-0", None, None),
    ("1_000 USD", None, "USD", None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CELLS)], "i int, raw string")
    coded, spec = P.coded_price(F.col("raw")), P.spec_price(F.col("raw"))
    rows = df.select(
        "i", coded["amount"].alias("ca"), coded["currency"].alias("cc"), spec["amount"].alias("sa"),
        spec["currency"].alias("sc"), spec["zero"].alias("sz"),
    ).collect()
    return {r["i"]: r for r in rows}


@pytest.mark.parametrize("i", range(len(CELLS)))
def test_cell_rules(parsed, i):
    cell, ca, cc, sa, sc = CELLS[i]
    row = parsed[i]
    assert (row["ca"], row["cc"]) == (ca, cc), cell
    assert (row["sa"], row["sc"]) == (sa, sc), cell


def test_spec_zero_flag(parsed):
    zeros = {CELLS[i][0] for i, r in parsed.items() if r["sz"]}
    assert zeros == {"0 USD", "0.00 USD", "0", "00", "-0"}


VOTES = [
    (("USD", "USD", "EUR"), "USD", "USD"),
    (("EUR", "USD", "USD"), "USD", "USD"),
    (("USD", "EUR", "USD"), "USD", "USD"),
    (("USD", "EUR", "MYR"), "USD", "USD"),
    (("USD", None, None), None, "USD"),
    ((None, "EUR", "USD"), None, "EUR"),
    ((None, None, None), None, None),
]


def test_currency_votes(spark):
    df = spark.createDataFrame([v[0] for v in VOTES], "a string, b string, c string")
    got = df.select(
        P.majority_currency_coded(F.col("a"), F.col("b"), F.col("c")).alias("coded"),
        P.majority_currency_spec(F.col("a"), F.col("b"), F.col("c")).alias("spec"),
    ).collect()
    assert [(r["coded"], r["spec"]) for r in got] == [(v[1], v[2]) for v in VOTES]


def _python_coded(cell):
    """The coded rules written out in plain Python, as a second statement of them."""
    text = re.sub(r"[\s\x1c-\x1f]+", " ", "nan" if cell is None else cell).strip()
    tokens = text.split(" ")
    number = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
    if len(tokens) == 2:
        amount = None if tokens[0] == "0" or not number.fullmatch(tokens[0]) else float(tokens[0])
        return amount, tokens[1]
    if len(tokens) == 1:
        t = tokens[0]
        if re.fullmatch(r"[0-9]+", t):
            return (None if t == "0" else float(t)), None
        return None, t
    return None, None


def _python_spec(cell):
    if cell is None:
        return None, None
    text = re.sub(r"[\s\x1c-\x1f]+", " ", cell).strip()
    m = re.fullmatch(r"(?:([+-]?[0-9]+(?:\.[0-9]+)?))?(?:(?<=\S) )?([A-Z]{3})?", text)
    if not text or not m or (m.group(1) is None and m.group(2) is None):
        return None, None
    if m.group(1) is not None and m.group(2) is not None and " " not in text:
        return None, None
    if m.group(1) is None and " " in text:
        return None, None
    amount = float(m.group(1)) if m.group(1) is not None else None
    return (None if amount == 0 else amount), m.group(2)


token = st.sampled_from(["0", "00", "12", "-5", "7.25", "1e3", ".5", "USD", "eur", "1,200", "x", "", "-0", "0.00"])
cells = st.one_of(
    st.none(),
    st.lists(token, min_size=1, max_size=3).map(" ".join),
    st.tuples(token, st.sampled_from([" ", "  ", "\t", NBSP, "\n"]), token).map("".join),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(cells, min_size=1, max_size=20))
def test_rules_match_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    coded, spec = P.coded_price(F.col("raw")), P.spec_price(F.col("raw"))
    got = df.select(coded["amount"], coded["currency"], spec["amount"], spec["currency"]).collect()
    for v, r in zip(values, got):
        assert (r[0], r[1]) == _python_coded(v), v
        assert (r[2], r[3]) == _python_spec(v), v


@pytest.mark.parametrize(("profile", "bad"), [("coded", ["1,200 USD", "1_000 USD", "USD 100"]), ("spec", ["1,200 USD", "see tariff note", "100 usd"])])
def test_strict_prices_stop_on_unreadable_amounts(spark, profile, bad):
    frame = lambda cells: spark.createDataFrame([(c,) for c in cells], "raw string")
    good = frame([c for c, *_ in CELLS if c is None or not c.strip() or c in ("100 USD", "0 USD", "USD", "100")])
    assert split_money(good, profile, strict=True).collect() == split_money(good, profile).collect()
    for cell in bad:
        with pytest.raises(Exception, match="unreadable price"):
            split_money(frame([cell]), profile, strict=True).collect()
