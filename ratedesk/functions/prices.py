"""Reading price texts such as ``1200 USD`` into an amount and a currency.

Two rule sets are offered:

* *coded* rules reproduce the long-standing behaviour of the desk's original
  script, quirks included: a missing cell is the text ``nan``, a bare decimal is
  read as a currency, and only the exact text ``0`` counts as zero.
* *spec* rules follow the written import requirements: a price is an amount, a
  three-letter upper-case currency, or both; every numeric zero becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of Unicode white space, including the ASCII separators 0x1c-0x1f that
# Python's str.isspace() also treats as white space. A list of them is read
# several times faster than the class ``\s`` with Unicode rules.
WHITE_SPACE = r"[\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
# White space at either end of a text.
EDGE_WHITE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# A number as Python's float() reads it, restricted to ASCII: sign, digits,
# optional point and fraction, optional exponent.
CODED_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DIGITS = r"^[0-9]+$"

# Strict price grammar: amount, currency, or amount + one space + currency.
SPEC_AMOUNT = r"[+-]?[0-9]+(?:\.[0-9]+)?"
SPEC_CURRENCY = r"[A-Z]{3}"
SPEC_PRICE = rf"^(?:{SPEC_AMOUNT}|{SPEC_CURRENCY}|{SPEC_AMOUNT} {SPEC_CURRENCY})$"


def collapsed(c: Column) -> Column:
    """Replace every white-space run by one space and trim; null stays null."""
    return F.trim(F.regexp_replace(c, WHITE_SPACE, " "))


def stripped(c: Column) -> Column:
    """Remove white space from both ends only."""
    return F.regexp_replace(c, EDGE_WHITE_SPACE, "")


def normalized_text(c: Column) -> Column:
    """Coded cell text: a missing cell renders as ``nan``, then white space collapses."""
    return collapsed(F.coalesce(c, F.lit("nan")))


def _unreadable(c: Column) -> Column:
    return F.raise_error(F.concat(F.lit("unreadable price: "), c)).cast("double")


def _once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is read.

    It also keeps the code that Spark generates small enough to be compiled.
    """
    return F.get(F.transform(F.array(value), use), 0)


def coded_price(c: Column, strict: bool = False) -> Column:
    """``struct<amount double, currency string>`` under the coded token rules.

    Two tokens: the first is the amount (``0`` gives null, unreadable gives null)
    and the second the currency. One token: digits only are an amount (``0``
    gives null), anything else is a currency. Three or more tokens: both null.
    With ``strict`` an unreadable amount before a currency stops the query.
    """
    text = normalized_text(c)
    tokens = F.split(text, " ")
    n = F.size(tokens)
    first = F.get(tokens, 0)
    second = F.get(tokens, 1)
    digits = first.rlike(DIGITS)
    amount = (
        F.when((n == 2) & (first != "0") & first.rlike(CODED_NUMBER), first.try_cast("double"))
        .when((n == 1) & digits & (first != "0"), first.try_cast("double"))
    )
    if strict:
        amount = F.when((n == 2) & ~first.rlike(CODED_NUMBER), _unreadable(c)).otherwise(amount)
    currency = F.when(n == 2, second).when((n == 1) & ~digits, first)
    return F.struct(amount.alias("amount"), currency.alias("currency"))


def spec_price(c: Column, strict: bool = False) -> Column:
    """``struct<amount double, currency string, zero boolean>`` under the strict rules.

    ``amount`` is null for zero; ``zero`` says the text held an amount equal to
    zero before it was nulled. Text outside the grammar gives nulls and false, or
    stops the query with ``strict``; blank cells never do.
    """
    checked = _once(collapsed(c), lambda text: F.struct(text.alias("text"), text.rlike(SPEC_PRICE).alias("ok")))

    def read(cell: Column) -> Column:
        text, ok = cell["text"], cell["ok"]
        # Signs and digits sort before letters, so one look at either end tells the parts.
        amount = F.when(ok & (text < "A"), F.substring_index(text, " ", 1).cast("double"))
        if strict:
            amount = F.when(~ok & (text != ""), _unreadable(c)).otherwise(amount)
        return F.struct(
            F.when(amount != 0, amount).alias("amount"),
            F.when(ok & (F.substring(text, -1, 1) >= "A"), F.substring(text, -3, 3)).alias("currency"),
            F.coalesce(amount == 0, F.lit(False)).alias("zero"),
        )

    return _once(checked, read)


def majority_currency_coded(c1: Column, c2: Column, c3: Column) -> Column:
    """Commonest of three currencies, null being a value and ties going leftmost."""
    return F.when(c2.eqNullSafe(c3), c2).otherwise(c1)


def majority_currency_spec(c1: Column, c2: Column, c3: Column) -> Column:
    """A currency held by two cells (nulls never vote), else the leftmost non-null."""
    return F.when(c2 == c3, c2).otherwise(F.coalesce(c1, c2, c3))
