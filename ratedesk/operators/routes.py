"""Cheapest ways between ports over legs whose validity periods overlap."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ratedesk.session import ship_package, staged

_PAIR = ["origin_code", "destination_code", "currency"]
_LEG = "struct<price:double,valid_from:date,valid_to:date>"
_FOUND = pa.schema(
    {
        "origin_code": pa.string(), "destination_code": pa.string(), "currency": pa.string(), "total": pa.float64(), "direct": pa.float64(),
        "via": pa.list_(pa.string()), "valid_from": pa.date32(), "valid_to": pa.date32(),
    }
)
#: The origins of a currency are dealt into so many parts, each searched by itself.
PARTS = 32
#: Prices held at once for one search: ports times days times origins.
CELLS = 6_000_000


def undominated(legs: DataFrame) -> DataFrame:
    """Drop each leg of a port pair that another one undercuts over its whole validity.

    Legs with equal validity are reduced to the cheapest first, in a map-side
    combined aggregate, so what a port pair gathers are its distinct periods.
    """
    cheapest = legs.groupBy(*_PAIR, "valid_from", "valid_to").agg(F.min("price").alias("price"))
    covers = "exists(kept, k -> k.valid_from <= p.valid_from and k.valid_to >= p.valid_to)"
    by_price = F.array_sort(F.collect_list(F.struct("price", "valid_from", "valid_to"))).alias("legs")
    frontier = F.expr(f"aggregate(legs, cast(array() as array<{_LEG}>), (kept, p) -> if({covers}, kept, concat(kept, array(p))))")
    return cheapest.groupBy(*_PAIR).agg(by_price).select(*_PAIR, F.inline(frontier))


class _Legs:
    """The legs of one currency, cheapest first, as arrays of port numbers, prices and day numbers.

    Legs that share a day share the first day of one of them, so only such days count.
    """

    def __init__(self, table: pa.Table):
        table = table.sort_by([(c, "ascending") for c in ("price", "valid_from", "valid_to", "origin_code", "destination_code")])
        ends = pa.chunked_array([*table["origin_code"].chunks, *table["destination_code"].chunks]).combine_chunks().dictionary_encode()
        self.ports, numbers = ends.dictionary, ends.indices.to_numpy()
        self.start, self.end = numbers[: len(table)], numbers[len(table) :]
        self.price = table["price"].to_numpy()
        self.valid_from, self.valid_to = (table[c].cast(pa.int32()).to_numpy() for c in ("valid_from", "valid_to"))
        days = np.unique(self.valid_from)
        self.days = len(days)
        self.origins = np.unique(self.start[table["searched"].to_numpy()])
        self.first, self.stop = np.searchsorted(days, self.valid_from), np.searchsorted(days, self.valid_to, "right")

    def further(self, reached: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest prices with up to one more leg, by port, day and origin, and the leg each came by (-1: none)."""
        prices, came_by = reached.copy(), np.full(reached.shape, -1, np.int32)
        open_ports = np.isfinite(reached).any(axis=(1, 2))
        for i in np.flatnonzero(open_ports[self.start]):
            days = slice(self.first[i], self.stop[i])
            price, known = reached[self.start[i], days] + self.price[i], prices[self.end[i], days]
            lower = price < known
            np.copyto(known, price, where=lower)
            np.copyto(came_by[self.end[i], days], i, where=lower)
        return prices, came_by

    def cheapest(self, origins: np.ndarray, most_legs: int) -> dict[str, np.ndarray]:
        """The cheapest path from each of ``origins`` to every port that it reaches."""
        columns = np.arange(len(origins))
        reached, steps = np.full((len(self.ports), self.days, len(origins)), np.inf), []
        reached[origins, :, columns] = 0
        column = np.full(len(self.ports), -1)
        column[origins] = columns
        own = np.flatnonzero(column[self.start] >= 0)[::-1]  # the cheapest leg of a pair is set last and stays
        best, last, day = np.full((len(self.ports), len(origins)), np.inf), np.full((len(self.ports), len(origins)), -1), np.zeros((len(self.ports), len(origins)), int)
        for table, values in ((best, self.price), (last, np.arange(len(self.price))), (day, self.first)):
            table[self.end[own], column[self.start[own]]] = values[own]
        direct = best.copy()
        for _ in range(most_legs - 1):
            reached, came_by = self.further(reached)
            steps.append(came_by)
        # The last leg is tried in the order of the least that a path over it can cost,
        # and only while that is below the best price found.
        least = reached.min(axis=1)
        bound = np.concatenate([(least[s] + p[:, None]).min(axis=1) for s, p in self._slices(self.start, self.price)])
        order = np.argsort(bound, kind="stable")
        for (tried,) in self._slices(order[np.isfinite(bound[order])], size=2048):
            useful = (least[self.start[tried]] + self.price[tried, None] < best[self.end[tried]]).any(axis=1)
            for i in tried[useful]:
                there = reached[self.start[i], self.first[i] : self.stop[i]]
                at = there.argmin(axis=0)
                price = there[at, columns] + self.price[i]
                lower = price < best[self.end[i]]
                best[self.end[i], lower], last[self.end[i], lower], day[self.end[i], lower] = price[lower], i, self.first[i] + at[lower]
        last[origins, columns] = -1
        end, col = np.nonzero(last >= 0)
        return {"end": end, "origin": origins[col], "total": best[end, col], "direct": direct[end, col]} | self._path(last[end, col], day[end, col], col, steps)

    @staticmethod
    def _slices(*arrays: np.ndarray, size: int = 65536):
        return (tuple(a[i : i + size] for a in arrays) for i in range(0, max(1, len(arrays[0])), size))

    def _path(self, last: np.ndarray, day: np.ndarray, col: np.ndarray, steps: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Follow each path back from its last leg: its ports but the destination, and its common days."""
        port, valid_from, valid_to = self.start[last], self.valid_from[last], self.valid_to[last]
        stops = [port]
        for came_by in reversed(steps):
            leg = came_by[port, day, col]
            moved = leg >= 0
            port = np.where(moved, self.start[leg], port)
            valid_from = np.where(moved, np.maximum(valid_from, self.valid_from[leg]), valid_from)
            valid_to = np.where(moved, np.minimum(valid_to, self.valid_to[leg]), valid_to)
            stops.append(port)
        return {"stops": np.stack(stops[::-1], axis=1), "valid_from": valid_from, "valid_to": valid_to}


def cheapest_paths(legs: DataFrame, most_legs: int = 3) -> DataFrame:
    """The cheapest path of up to ``most_legs`` legs per port pair and currency.

    ``legs`` holds the port pair, ``currency``, ``valid_from``, ``valid_to`` and a
    ``price`` above zero. All legs of a path are valid on a common day. Paths are not
    listed: for each origin, the lowest price at each port and day is carried on leg by
    leg, so the work is bounded by legs times ports, however many paths they form. A
    detour through a port already visited always costs more than the path without it,
    so cheapest paths touch no port twice.
    """
    legs = staged(undominated(legs.filter("origin_code != destination_code")), "legs")
    ship_package(legs.sparkSession)
    home = F.pmod(F.xxhash64("origin_code"), F.lit(PARTS)).cast("int")
    dealt = legs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))).withColumn("searched", home == F.col("part"))

    def search(table: pa.Table) -> pa.Table:
        network = _Legs(table)
        size = max(1, CELLS // (len(network.ports) * network.days))
        found = [network.cheapest(network.origins[i : i + size], most_legs) for i in range(0, len(network.origins), size)]
        currency = table["currency"][0]
        return pa.concat_tables([_as_table(paths, network.ports, currency) for paths in found] or [_FOUND.empty_table()])

    groups = dealt.repartition(4 * PARTS, "currency", "part").groupBy("currency", "part")
    return groups.applyInArrow(search, from_arrow_schema(_FOUND))


def _as_table(paths: dict[str, np.ndarray], ports: pa.Array, currency: pa.Scalar) -> pa.Table:
    stops, origin = paths["stops"], paths["origin"]
    via = stops != origin[:, None]
    via[:, 1:] &= stops[:, 1:] != stops[:, :-1]  # a path of fewer legs waits at a port
    offsets = np.concatenate([[0], via.sum(axis=1).cumsum()]).astype(np.int32)
    total, direct = paths["total"], paths["direct"]
    return pa.table(
        [
            ports.take(pa.array(origin)),
            ports.take(pa.array(paths["end"])),
            pa.repeat(currency, len(origin)),
            pa.array(total),
            pa.array(direct, mask=np.isinf(direct)),
            pa.ListArray.from_arrays(offsets, ports.take(pa.array(stops[via]))),
            *[pa.array(paths[c].astype(np.int32)).cast(pa.date32()) for c in ("valid_from", "valid_to")],
        ],
        schema=_FOUND,
    )
