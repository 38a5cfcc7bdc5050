"""Vectorised word and shingle hashes of one text.

A word is a maximal run of letters and digits of the NFC-normalised, lower-case
text. All hashes are 64-bit and depend only on the characters, so they agree
between tasks, runs and machines.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


@cache
def _in_word() -> np.ndarray:
    """Whether each code point belongs to a word."""
    return np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the base ("up") or of its inverse mod 2**64 ("down")."""
    if len(_powers[kind]) < n:
        step = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        table = np.full(max(n, 1 << 15), step, np.uint64)
        table[0] = 1
        _powers[kind] = np.multiply.accumulate(table)
    return _powers[kind][:n]


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values; each seed gives an independent order."""
    x = x + np.uint64((seed * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) % (1 << 64))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def normal(text: str | None) -> str:
    return unicodedata.normalize("NFC", text or "").lower()


def prefix_hashes(text: str | None, letters: tuple[int | None, ...]) -> list[np.ndarray]:
    """For each entry of ``letters``, a hash of so many first letters of every word (None: the whole word)."""
    codes = np.frombuffer(normal(text).encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = _in_word()[codes]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint64(0x632BE5AB)) * _power("up", len(codes)), out=sums[1:])
    before, back = sums[starts], _power("down", len(codes) + 1)[starts]
    return [mixed((sums[np.minimum(ends, starts + n) if n else ends] - before) * back) for n in letters]


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in text order; null and wordless texts give none."""
    return prefix_hashes(text, (None,))[0]


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """One hash per run of ``k`` words; a shorter text has one shingle, itself."""
    k = min(k, len(words))
    if not k:
        return words
    n = len(words) - k + 1
    out = np.full(n, k, np.uint64)
    for i in range(k):
        out = out * np.uint64(0xC2B2AE3D27D4EB4F) + words[i : i + n]
    return mixed(out)


def occurrence_labelled(values: np.ndarray) -> np.ndarray:
    """Make repeats distinct: the n-th occurrence of a value is labelled with n."""
    ranked = np.sort(values)
    if (ranked[1:] != ranked[:-1]).all():
        return values
    order = np.argsort(values, kind="stable")
    first = np.ones(len(values), bool)
    first[1:] = ranked[1:] != ranked[:-1]
    place = np.arange(len(values))
    number = np.empty(len(values), np.uint64)
    number[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    return np.where(number > 0, mixed(values + number * np.uint64(_BASE)), values)
