"""Least-squares effects of several categories on a value, over data of any size.

The offers are only read to count how often two category levels meet and to sum
the value per level. These normal equations have one entry per pair of levels,
however many offers there are, and one task solves those of a group by conjugate
gradients.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratedesk.session import ship_package, staged

#: Remaining error of the equations, relative to their right-hand side, at which the solution counts as found.
TOLERANCE = 1e-12


def solved(a: np.ndarray, b: np.ndarray, n: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Effects of all levels: ``n`` counts the rows in which levels ``a`` and ``b`` meet, ``sums`` adds up the value per level.

    Every pair of levels is listed once, and each level with itself. Levels that
    the data cannot tell apart share their effect; sums of effects are unique.
    """
    other = a != b
    rows, columns, weights = np.concatenate([a, b[other]]), np.concatenate([b, a[other]]), np.concatenate([n, n[other]])
    times = lambda x: np.bincount(rows, weights * x[columns], len(sums))
    scale = 1 / np.sqrt(np.bincount(a[~other], n[~other], len(sums)))
    effects, left = np.zeros(len(sums)), sums * scale
    step, size = left.copy(), left @ left
    enough = size * TOLERANCE**2
    for _ in range(20 * len(sums)):
        if size <= enough:
            break
        ahead = times(step * scale) * scale
        length = size / (step @ ahead)
        effects, left = effects + length * step, left - length * ahead
        size, before = left @ left, size
        step = left + size / before * step
    return effects * scale


def _group_effects(equations: pd.DataFrame) -> pd.DataFrame:
    levels, places = np.unique(np.concatenate([equations["a"], equations["b"]]), return_inverse=True)
    a, b = np.split(places, 2)
    sums = np.bincount(a, equations["value"].fillna(0.0), len(levels))
    effects = solved(a, b, equations["n"].to_numpy(float), sums)
    return pd.DataFrame({"group": equations["group"].iloc[0], "level": levels, "effect": effects})


def with_expected(rows: DataFrame, group: str, categories: list[str], value: str) -> DataFrame:
    """Add ``expected``: the sum of one effect per category that fits ``value`` best within the ``group``.

    Best means the least sum of squared errors over all rows of the group.
    Group, categories and value are not null; categories are texts.
    """
    ship_package(rows.sparkSession)
    rows = staged(rows, "offers")
    level = {c: F.concat(F.lit(f"{i}:"), F.col(c)) for i, c in enumerate(categories)}
    met = [F.struct(level[a].alias("a"), level[b].alias("b"), F.when(F.lit(a == b), F.col(value)).alias("value")) for i, a in enumerate(categories) for b in categories[i:]]
    pairs = rows.select(F.col(group).alias("group"), F.explode(F.array(*met)).alias("of")).groupBy("group", "of.a", "of.b")
    equations = pairs.agg(F.count("*").alias("n"), F.sum("of.value").alias("value"))
    effects = staged(equations.groupBy("group").applyInPandas(_group_effects, "group string, level string, effect double"), "effects")
    total = F.lit(0.0)
    for i, c in enumerate(categories):
        one = effects.select(F.col("group").alias("_group"), F.col("level").alias("_level"), F.col("effect").alias(f"_effect_{i}"))
        rows = rows.join(one, (F.col(group) == F.col("_group")) & (level[c] == F.col("_level"))).drop("_group", "_level")
        total = total + F.col(f"_effect_{i}")
    return rows.withColumn("expected", total).drop(*[f"_effect_{i}" for i in range(len(categories))])
