"""Codes that usually occur together, and sets that lack one of them.

A set of codes is a number with one bit per code. The data are reduced to a count
per distinct set, at most two to the power of the number of codes, so the search
over all rules works on small tables whatever the size of the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratedesk.session import ship_package, staged


def _bits(codes: int) -> list[np.ndarray]:
    """For each code, the sets without it."""
    sets = np.arange(1 << codes)
    return [sets[sets >> i & 1 == 0] for i in range(codes)]


def holding(sets: np.ndarray, n: np.ndarray, codes: int) -> np.ndarray:
    """For every set, how many of the counted sets hold all of it."""
    counts = np.bincount(sets, n, 1 << codes)
    for i, without in enumerate(_bits(codes)):
        counts[without] += counts[without | 1 << i]
    return counts


def bundle_rules(counts: DataFrame, codes: list[str], share: float, confidence: float) -> DataFrame:
    """``(set, further, lanes, with_further, confidence)``: codes that a further one usually joins.

    ``counts`` holds distinct ``set`` numbers and their ``lanes``. The whole set
    occurs in at least ``share`` of all lanes, and at least ``confidence`` of these
    also have the code numbered ``further``.
    """
    ship_package(counts.sparkSession)

    def found(group: pd.DataFrame) -> pd.DataFrame:
        further, total = int(group["further"].iloc[0]), group["lanes"].sum()
        lanes = holding(group["set"].to_numpy(), group["lanes"].to_numpy(float), len(codes))
        sets = _bits(len(codes))[further][1:]
        sets = sets[(lanes[sets] > 0) & (lanes[sets] / total >= share)]
        both = lanes[sets | 1 << further]
        kept = both / lanes[sets] >= confidence
        return pd.DataFrame({"set": sets, "further": further, "lanes": lanes[sets], "with_further": both, "confidence": both / lanes[sets]})[kept]

    each = counts.select("set", "lanes", F.explode(F.sequence(F.lit(0), F.lit(len(codes) - 1))).alias("further"))
    return each.groupBy("further").applyInPandas(found, "set int, further int, lanes bigint, with_further bigint, confidence double")


def missing_codes(counts: DataFrame, rules: DataFrame, codes: list[str]) -> DataFrame:
    """``(set, further, confidence)``: sets that hold the whole set of a rule but not its further code.

    Of several such rules the most reliable one gives the confidence.
    """
    size = len(codes)

    def found(rules: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
        if rules.empty or sets.empty:
            return pd.DataFrame({"set": [], "further": [], "confidence": []})
        further, best = int(rules["further"].iloc[0]), np.zeros(1 << size)
        best[rules["set"]] = rules["confidence"]
        for i, without in enumerate(_bits(size)):
            best[without | 1 << i] = np.maximum(best[without | 1 << i], best[without])
        seen = sets["set"].to_numpy()
        seen = seen[(seen >> further & 1 == 0) & (best[seen] > 0)]
        return pd.DataFrame({"set": seen, "further": further, "confidence": best[seen]})

    each = counts.select("set", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("further"))
    return rules.groupBy("further").cogroup(each.groupBy("further")).applyInPandas(found, "set int, further int, confidence double")


def code_set(present, codes: list[str]):
    """The number of a set: ``present`` gives the condition for each code."""
    return sum((F.when(present(c), 1 << i).otherwise(0) for i, c in enumerate(codes)), F.lit(0)).cast("int")


def counted_sets(lanes: DataFrame) -> DataFrame:
    return staged(lanes.groupBy("set").agg(F.count("*").alias("lanes")), "code-sets")
