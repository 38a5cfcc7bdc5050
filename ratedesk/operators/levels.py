"""Finding the points at which the level of a series changes for good."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratedesk.session import ship_package


def segment_starts(values: np.ndarray, penalty: float) -> list[int]:
    """Starts of the constant runs that fit ``values`` best.

    The sum of squared distances from the runs' means, plus ``penalty`` for each
    run, is the smallest possible. Of equal solutions, the last run is the longest.
    """
    n = len(values)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    best, start = np.zeros(n + 1), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        begin = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - begin)
        totals = best[:end] + np.maximum(spread, 0) + penalty
        start[end] = np.flatnonzero(totals <= totals.min() + 1e-12)[0]
        best[end] = totals[start[end]]
    starts, end = [], n
    while end:
        end = int(start[end])
        starts.append(end)
    return starts[::-1]


def level_shifts(points: DataFrame, series: list[str], at: str, value: str, penalty: float) -> DataFrame:
    """One row per change of level: ``series``, ``at``, ``old_level``, ``new_level``, ``points``.

    ``at`` is the first point of the new level and ``points`` how many it lasts.
    Levels are geometric means, as prices move by factors; values must be above
    zero. A series is gathered in one row, so it must be short, such as months.
    """
    ship_package(points.sparkSession)
    gathered = points.groupBy(*series).agg(F.sort_array(F.collect_list(F.struct(F.col(at).alias("at"), F.log(value).alias("log")))).alias("_points"))
    gathered = gathered.filter(F.size("_points") > 1).select(*series, F.col("_points.at").alias("_at"), F.col("_points.log").alias("_log"))

    def shifts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for *key, times, logs in batch.itertuples(index=False, name=None):
                starts = segment_starts(np.asarray(logs, float), penalty)
                runs = np.split(np.asarray(logs, float), starts[1:])
                levels = [float(np.exp(run.mean())) for run in runs]
                rows += [(*key, times[s], a, b, len(run)) for s, a, b, run in zip(starts[1:], levels, levels[1:], runs[1:], strict=False)]
            yield pd.DataFrame(rows, columns=[*series, at, "old_level", "new_level", "points"])

    kinds = dict(points.dtypes)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in [*series, at])
    return gathered.mapInPandas(shifts, f"{schema}, old_level double, new_level double, points int")
