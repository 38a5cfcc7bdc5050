"""Personal data in texts, by anchor search and local parsers.

One pass of an Aho-Corasick automaton finds anchors: at-signs, plus signs, digits,
URL schemes and words that announce an account number. At each anchor a parser
looks only at the characters next to it, expands to the bounds of an address or
number, and validates it. Text without anchors is read once and never parsed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratedesk.session import ship_package

#: Kinds of span in the order used to break ties. The first four are counted.
KINDS = ("email", "ip", "card", "phone", "account", "userinfo")
#: Words that announce an account or identity number after them.
ACCOUNT_CUES = ("iban", "account", "acct", "konto", "compte", "cuenta", "ssn", "passport")
SCHEMES = ("http://", "https://", "ftp://")

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_RUN = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCOUNT = re.compile(r"(?:\s*(?:no|nr|number|n°))?[\s.:#]*([A-Z]{0,2}[0-9](?:[ -]?[A-Z0-9]){5,33})\b")
_USERINFO = re.compile(r"[^\s/?#@]+(?=@)")


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for sign in ("@", "+", *"0123456789"):
        automaton.add_word(sign, (sign if sign in "@+" else "digit", 1))
    for word, kind in [*((s, "scheme") for s in SCHEMES), *((c, "cue") for c in ACCOUNT_CUES)]:
        for form in {word, word.upper(), word.capitalize()}:
            automaton.add_word(form, (kind, len(form)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether the check digit at the end of a card number fits."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all personal data, by start, then in the order of ``KINDS``.

    Emails, IP addresses, card and phone numbers do not overlap others of their
    kind; the leftmost counts. Account numbers follow a cue word, and user
    information stands between a URL scheme and an at-sign. Offsets are code points.
    """
    text = text or ""
    found: list[tuple[str, int, int]] = []
    done = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        done[kind] = end  # text that failed a check is not tried again
        if valid:
            found.append((kind, start, end))

    for last, (anchor, length) in _anchors().iter(text):
        at, after = last - length + 1, last + 1
        if anchor == "@" and at >= done["email"]:
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL_CHARS:
                start -= 1
            if start < at and (domain := _DOMAIN.match(text, at)):
                take("email", start, domain.end())
        elif anchor == "+" and at >= done["phone"] and (m := _PHONE.match(text, at)):
            take("phone", at, m.end(), 10 <= len(_digits(m[0])) <= 15)
        elif anchor == "digit":
            if at >= done["ip"]:
                m = _IP.match(text, at)
                if m:
                    take("ip", at, m.end(), all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")))
                else:
                    done["ip"] = _RUN.match(text, at).end()
            if at >= done["card"]:
                m = _CARD.match(text, at)
                if m:
                    digits = _digits(m[0])
                    take("card", at, m.end(), 14 <= len(digits) <= 19 and luhn(digits))
        elif anchor == "cue" and at >= done["account"] and not text[at - 1 : at].isalnum():
            if m := _ACCOUNT.match(text, after):
                take("account", m.start(1), m.end(1))
        elif anchor == "scheme" and (m := _USERINFO.match(text, after)):
            take("userinfo", after, m.end())
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and ``found``, an array of ``kind``, ``start``, ``end`` and ``value``.

    A null or empty text has none. Rows without an id, or repeating one, are
    documents like any other.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b, "value": text[a:b]} for k, a, b in find_spans(text)] for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "found": found})

    kind = docs.schema["id"].dataType.simpleString()
    found = docs.mapInPandas(search, f"id {kind}, found array<struct<kind: string, start: int, end: int, value: string>>")
    return found.withColumnRenamed("id", id_col)


def span_digest(found: DataFrame) -> DataFrame:
    """Per document: counts of the first four kinds, a SHA-256 of their spans, and all spans as text."""
    kinds = F.transform("found", lambda s: s["kind"])
    counted = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS[:4]]
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"].isin(*KINDS[:4]))
    return found.select(*[c for c in found.columns if c != "found"], *counted, F.sha2(line(base), 256).alias("base_sha256"), line("found").alias("spans"))
