"""A minimal acyclic transducer from a sorted list of words to their positions in it.

Words are bytes without zeros. States that accept the same endings are one state,
and every arc carries the number of words that the arcs before it lead to, so the
outputs along a word add up to its position.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

_END = 0


class Transducer(NamedTuple):
    """Arcs sorted by ``keys`` (state and byte), the state each leads to, its output, and the first state."""

    keys: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    start: int


def build_transducer(words: Iterable[bytes]) -> Transducer:
    """The transducer of distinct words in ascending order, built in one pass over them."""
    known = {(): (_END, 1)}  # arcs of a finished state: its number and how many endings it accepts
    path: list[list[tuple[int, int, int]]] = [[]]  # arcs so far of each state along the last word
    last = b""

    def finish(depth: int) -> None:
        while len(path) > depth:
            state = tuple(path.pop())
            if state not in known:
                known[state] = len(known), sum(n for _, _, n in state)
            path[-1].append((last[len(path) - 1], *known[state]))

    for word in words:
        word += b"\0"  # closes the word, so that none is the start of another
        same = 0
        while same < len(last) and word[same] == last[same]:
            same += 1
        finish(same + 1)
        path.extend([] for _ in word[same:])
        last = word
    finish(1)
    start = tuple(path[0])
    if start not in known:
        known[start] = len(known), 0
    arcs = [(number << 8 | byte, target, n, at == 0) for state, (number, _) in known.items() for at, (byte, target, n) in enumerate(state)]
    keys, targets, counts, first = np.array(arcs, np.int64).reshape(-1, 4).T
    before = np.cumsum(counts) - counts
    opening = np.maximum.accumulate(np.where(first == 1, np.arange(len(first)), 0)) if len(first) else first
    return Transducer(keys, targets, before - before[opening], known[start][0])


def positions(transducer: Transducer, words: list[bytes]) -> np.ndarray:
    """Position of each of ``words``, -1 for unknown ones. All words take each step together."""
    found = np.zeros(len(words), np.int64)
    if not words or not len(transducer.keys):
        return found - 1
    text = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
    place = np.zeros(len(words), np.int64)
    place[1:] = np.cumsum([len(w) + 1 for w in words[:-1]])
    on = np.arange(len(words))
    state = np.full(len(words), transducer.start)
    while len(on):
        key = state << 8 | text[place]
        arc = np.minimum(np.searchsorted(transducer.keys, key), len(transducer.keys) - 1)
        fits = transducer.keys[arc] == key
        found[on[~fits]] = -1
        on, arc, place = on[fits], arc[fits], place[fits] + 1
        found[on] += transducer.outputs[arc]
        state = transducer.targets[arc]
        more = state != _END
        on, place, state = on[more], place[more], state[more]
    return found
